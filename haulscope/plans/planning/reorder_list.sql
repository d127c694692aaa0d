WITH counts AS (
    SELECT *, CASE WHEN try_cast(last_updated AS TIMESTAMP)::VARCHAR = last_updated
                    AND length(last_updated) = 19 THEN last_updated END AS counted_at
    FROM inventory WHERE quantity_on_hand IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY warehouse_id, product_id ORDER BY counted_at DESC NULLS LAST, inventory_id DESC) = 1
),
recent AS (
    SELECT origin_warehouse_id AS warehouse_id, product_id, sum(quantity) AS units
    FROM shipments JOIN shipment_items USING (shipment_id)
    WHERE quantity > 0 AND (SELECT max(shipment_date) FROM shipments) - shipment_date < 90
    GROUP BY 1, 2
)
SELECT warehouse_id, product_id, quantity_on_hand, reorder_level,
       ifnull(units, 0)::BIGINT AS recent_units,
       90 * greatest(quantity_on_hand, 0)::BIGINT / units AS days_of_cover
FROM counts LEFT JOIN recent USING (warehouse_id, product_id)
WHERE quantity_on_hand < reorder_level
