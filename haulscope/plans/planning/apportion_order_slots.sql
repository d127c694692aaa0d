WITH demand AS (
    SELECT customer_id, count(order_id) AS order_count, 9 * count(*) OVER () AS to_share,
           nullif(sum(count(order_id)) OVER (), 0) AS all_orders
    FROM customers LEFT JOIN customer_orders USING (customer_id)
    GROUP BY 1
),
quotas AS (
    SELECT *, to_share * order_count // all_orders AS whole,
           row_number() OVER (ORDER BY to_share * order_count % all_orders DESC, customer_id) AS turn
    FROM demand
)
SELECT customer_id, order_count,
       ifnull(1 + whole + (turn <= to_share - sum(whole) OVER ())::INT, 10)::BIGINT AS slots
FROM quotas
