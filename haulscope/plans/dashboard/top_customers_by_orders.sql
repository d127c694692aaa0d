SELECT customer_id, customer_name, customer_type, count(*) AS order_count,
       sum(total_amount)::DECIMAL(22, 2) AS total_spent,
       (200 * total_spent + sign(total_spent) * count(total_amount))::HUGEINT
           // nullif(2 * count(total_amount), 0) / 100 AS avg_order_value
FROM customers JOIN customer_orders USING (customer_id)
GROUP BY 1, 2, 3
ORDER BY 4 DESC, 1
LIMIT 20
