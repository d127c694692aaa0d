WITH counted AS (
    SELECT warehouse_id, product_id, quantity_on_hand, quantity_on_hand::DECIMAL(20) * weight_kg AS kg
    FROM inventory LEFT JOIN products USING (product_id)
    WHERE quantity_on_hand IS NOT NULL
),
loads AS (
    SELECT warehouse_id, warehouse_name, warehouse_type, country, capacity_sqft,
           count(DISTINCT product_id) AS unique_products,
           ifnull(sum(quantity_on_hand), 0)::BIGINT AS total_units,
           ifnull(sum(kg), 0)::DECIMAL(22, 2) AS total_weight_kg
    FROM warehouses LEFT JOIN counted USING (warehouse_id)
    WHERE product_id IS NOT NULL OR warehouse_id NOT IN (SELECT warehouse_id FROM inventory)
    GROUP BY ALL
),
densities AS (
    SELECT *, (total_weight_kg * 100)::HUGEINT * sign(capacity_sqft) AS hundredths,
           nullif(abs(capacity_sqft::BIGINT), 0) AS area
    FROM loads
)
SELECT * EXCLUDE (hundredths, area),
       (200 * hundredths + sign(hundredths) * area) // (2 * area) / 10000 AS weight_per_sqft,
       CASE WHEN hundredths > 50 * area THEN 'Over-utilized'
            WHEN hundredths < 5 * area THEN 'Under-utilized'
            ELSE 'Normal' END AS utilization_flag
FROM densities
ORDER BY warehouse_type, weight_per_sqft DESC NULLS FIRST, warehouse_id
