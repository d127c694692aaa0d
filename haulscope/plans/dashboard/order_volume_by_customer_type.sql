SELECT customer_type, count(DISTINCT customer_id) AS customer_count, count(order_id) AS total_orders,
       (200 * sum(total_amount) + sign(sum(total_amount)) * count(total_amount))::HUGEINT
           // nullif(2 * count(total_amount), 0) / 100 AS avg_order_value,
       sum(total_amount)::DECIMAL(22, 2) AS total_revenue
FROM customers LEFT JOIN customer_orders USING (customer_id)
GROUP BY 1
ORDER BY 3 DESC, 1
