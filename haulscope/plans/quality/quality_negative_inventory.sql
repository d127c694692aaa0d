SELECT 'Negative Inventory' AS issue, count(quantity_on_hand) AS total_records,
       count(*) FILTER (quantity_on_hand < 0) AS negative_count,
       (20000 * negative_count + total_records) // nullif(2 * total_records, 0) / 100 AS negative_pct,
       '~3%' AS target
FROM inventory
