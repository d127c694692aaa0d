WITH spread AS (
    SELECT quantile_cont(n, [0.5, 0.75, 0.9, 0.95, 0.99])::DECIMAL(18, 4)[] AS q,
           max(n) AS max_orders,
           (20 * sum(n) + count(*)) // nullif(2 * count(*), 0) / 10 AS avg_orders
    FROM (SELECT count(*) AS n FROM customer_orders GROUP BY customer_id)
)
SELECT round(q[1], 1)::DOUBLE AS p50_orders, round(q[2], 1)::DOUBLE AS p75_orders,
       round(q[3], 1)::DOUBLE AS p90_orders, round(q[4], 1)::DOUBLE AS p95_orders,
       round(q[5], 1)::DOUBLE AS p99_orders, max_orders, avg_orders
FROM spread
