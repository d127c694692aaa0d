WITH stock AS (
    SELECT warehouse_type, sum(quantity_on_hand) AS units,
           sum(quantity_on_hand::DECIMAL(20) * weight_kg) AS kg
    FROM inventory JOIN products USING (product_id) JOIN warehouses USING (warehouse_id)
    GROUP BY 1
),
sites AS (SELECT warehouse_type, count(*) AS n, sum(capacity_sqft) AS area FROM warehouses GROUP BY 1)
SELECT warehouse_type, n AS warehouse_count,
       ((2 * area + sign(area) * n) // (2 * n))::BIGINT AS avg_capacity_sqft,
       ifnull((2 * units + sign(units) * n) // (2 * n), 0)::BIGINT AS avg_units_stored,
       ifnull((200 * kg + sign(kg) * n)::HUGEINT // (2 * n), 0) / 100 AS avg_weight_stored
FROM sites LEFT JOIN stock USING (warehouse_type)
ORDER BY 1
