WITH typical AS (
    SELECT product_category,
           geomean(if(weight_kg > 0, weight_kg::DOUBLE, NULL)) AS weight,
           geomean(if(unit_cost > 0, unit_cost::DOUBLE, NULL)) AS cost,
           2 * sum(fragile_flag::INT) > count(fragile_flag) AS fragile
    FROM products
    GROUP BY 1
)
SELECT product_id, coalesce(p.weight_kg::DOUBLE, weight) AS weight_kg,
       coalesce(p.unit_cost::DOUBLE, cost) AS unit_cost, coalesce(p.fragile_flag, fragile) AS fragile_flag
FROM products p JOIN typical USING (product_category)
WHERE p.weight_kg IS NULL OR p.unit_cost IS NULL OR p.fragile_flag IS NULL
