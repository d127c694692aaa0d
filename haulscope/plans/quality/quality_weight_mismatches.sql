WITH weighed AS (
    SELECT shipment_id, total_weight, sum(quantity::DECIMAL(20) * weight_kg) AS kg
    FROM shipments JOIN shipment_items USING (shipment_id) JOIN products USING (product_id)
    WHERE total_weight IS NOT NULL
    GROUP BY 1, 2
)
SELECT 'Weight Mismatches in shipments' AS issue, count(*) AS total_checked,
       count(*) FILTER (kg > 0 AND total_weight NOT BETWEEN 0.85 * kg AND 1.15 * kg) AS mismatch_count,
       (20000 * mismatch_count + count(*)) // nullif(2 * count(*), 0) / 100 AS mismatch_pct,
       '10%' AS target
FROM weighed
