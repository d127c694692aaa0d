SELECT 'Duplicate SKUs' AS issue, count(*) AS total_products,
       count(*) FILTER (copy_no > 1) AS duplicate_sku_count,
       (20000 * duplicate_sku_count + count(*)) // nullif(2 * count(*), 0) / 100 AS duplicate_pct,
       '2%' AS target
FROM (SELECT row_number() OVER (PARTITION BY sku) AS copy_no FROM products)
