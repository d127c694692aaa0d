SELECT 'Orphaned Product IDs in shipment_items' AS issue, count(*) AS total_items,
       count(*) - count(sku) AS orphaned_count,
       (20000 * orphaned_count + count(*)) // nullif(2 * count(*), 0) / 100 AS orphaned_pct,
       '8-10%' AS target
FROM shipment_items LEFT JOIN products USING (product_id)
