SELECT date_trunc('month', order_date)::DATE AS month, customer_type, count(*) AS order_count,
       count(DISTINCT customer_id) AS active_customers,
       sum(total_amount)::DECIMAL(22, 2) AS monthly_revenue
FROM customers JOIN customer_orders USING (customer_id)
GROUP BY 1, 2
ORDER BY 1, 2
