WITH ranked AS (
    SELECT customer_type, count(*) AS n, count(*) OVER (PARTITION BY customer_type) AS everyone,
           row_number() OVER (PARTITION BY customer_type ORDER BY count(*) DESC) - 1 AS ahead
    FROM customer_orders JOIN customers USING (customer_id)
    GROUP BY customer_type, customer_id
)
SELECT customer_type, count(*) AS ordering_customers, sum(n)::BIGINT AS order_count,
       (count(*) - 1 - 2 * sum(n * ahead) / sum(n)) / count(*) AS gini,
       sum(n * least(greatest(0.01 * everyone - ahead, 0), 1))::DOUBLE / sum(n) AS top_1_percent_share,
       sum(n * least(greatest(0.2 * everyone - ahead, 0), 1))::DOUBLE / sum(n) AS top_20_percent_share
FROM ranked
GROUP BY 1
