SELECT origin_warehouse_id, count(*) AS total_items, count(*) - count(sku) AS orphaned_count,
       (20000 * orphaned_count + count(*)) // (2 * count(*)) / 100 AS orphaned_pct,
       orphaned_pct BETWEEN 7 AND 11 AS passed
FROM shipment_items LEFT JOIN products USING (product_id) LEFT JOIN shipments USING (shipment_id)
GROUP BY 1
