WITH months AS (
    SELECT date_trunc('month', shipment_date)::DATE AS month, count(*) AS n,
           sum(shipment_cost) AS total, median((shipment_cost * 100)::BIGINT) AS median_cents
    FROM shipments
    WHERE shipment_cost IS NOT NULL
    GROUP BY 1
)
SELECT month, n AS shipment_count,
       (200 * total + sign(total) * n)::HUGEINT // (2 * n) / 100 AS avg_cost,
       round(median_cents) / 100 AS median_cost,
       total::DECIMAL(22, 2) AS total_cost_sum
FROM months
ORDER BY 1
