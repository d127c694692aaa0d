WITH weights AS (
    SELECT shipment_id, sum(quantity::DECIMAL(20) * ifnull(weight_kg, 0)) AS kg
    FROM shipment_items LEFT JOIN products USING (product_id)
    GROUP BY 1
)
SELECT shipment_id, shipments.total_weight AS old_weight, try_cast(kg AS DECIMAL(10, 2)) AS total_weight
FROM shipments LEFT JOIN weights USING (shipment_id)
