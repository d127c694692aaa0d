WITH valued AS (
    SELECT product_id,
           ifnull(greatest(unit_cost, 0) * (sum(quantity) FILTER (quantity > 0))::DECIMAL(20), 0)
               ::DECIMAL(22, 2) AS shipped_value
    FROM products LEFT JOIN shipment_items USING (product_id)
    GROUP BY product_id, unit_cost
),
ranked AS (
    SELECT *, row_number() OVER by_value AS value_rank, sum(shipped_value) OVER by_value AS so_far,
           sum(shipped_value) OVER () AS total
    FROM valued
    WINDOW by_value AS (ORDER BY shipped_value DESC, product_id)
)
SELECT product_id, shipped_value, value_rank, so_far::DOUBLE / nullif(total, 0) AS cumulative_share,
       CASE WHEN so_far - shipped_value < 0.80 * total THEN 'A'
            WHEN so_far - shipped_value < 0.95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
