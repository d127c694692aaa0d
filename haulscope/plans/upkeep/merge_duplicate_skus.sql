WITH coded AS (
    SELECT product_id, created_at,
           translate(trim(sku, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
               AS clean_sku
    FROM products
)
SELECT product_id, clean_sku,
       first(product_id) OVER (PARTITION BY clean_sku ORDER BY created_at NULLS LAST, product_id)
           AS survivor_id,
       (SELECT count(*) FROM shipment_items i WHERE i.product_id = coded.product_id) AS item_rows,
       (SELECT count(*) FROM inventory i WHERE i.product_id = coded.product_id) AS inventory_rows
FROM coded
QUALIFY product_id <> survivor_id
