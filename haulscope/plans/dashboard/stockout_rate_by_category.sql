SELECT product_category, warehouse_type, count(*) AS inventory_records,
       sum((quantity_on_hand <= 0)::INT)::BIGINT AS stockout_count,
       sum((quantity_on_hand < 0)::INT)::BIGINT AS negative_inventory,
       (20000 * stockout_count + count(*)) // (2 * count(*)) / 100 AS stockout_pct
FROM inventory JOIN products USING (product_id) JOIN warehouses USING (warehouse_id)
WHERE quantity_on_hand IS NOT NULL
GROUP BY 1, 2
ORDER BY 6 DESC, 1, 2
