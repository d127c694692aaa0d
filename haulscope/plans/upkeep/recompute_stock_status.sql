SELECT inventory_id, stock_status AS stored_status,
       CASE WHEN quantity_on_hand <= 0 THEN 'out_of_stock'
            WHEN quantity_on_hand IS NULL OR reorder_level IS NULL THEN NULL
            ELSE if(quantity_on_hand < reorder_level, 'low_stock', 'in_stock') END AS derived_status,
       ifnull(derived_status <> ifnull(stock_status, ''), false) AS is_stale
FROM inventory
