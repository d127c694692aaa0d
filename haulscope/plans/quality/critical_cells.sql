-- One row for each value of the six critical columns.
critical_cells(table_name, column_name, is_null) AS (
    SELECT 'customer_orders', unnest(['order_priority', 'fulfillment_warehouse_id']),
           unnest([order_priority IS NULL, fulfillment_warehouse_id IS NULL])
    FROM customer_orders
    UNION ALL
    SELECT 'inventory', unnest(['quantity_on_hand', 'reorder_level']),
           unnest([quantity_on_hand IS NULL, reorder_level IS NULL])
    FROM inventory
    UNION ALL
    SELECT 'shipments', unnest(['carrier', 'shipment_cost']),
           unnest([carrier IS NULL, shipment_cost IS NULL])
    FROM shipments
    UNION ALL
    -- Rows that count for nothing, so that the columns of an empty table appear too.
    VALUES ('customer_orders', 'order_priority', NULL),
           ('customer_orders', 'fulfillment_warehouse_id', NULL),
           ('inventory', 'quantity_on_hand', NULL), ('inventory', 'reorder_level', NULL),
           ('shipments', 'carrier', NULL), ('shipments', 'shipment_cost', NULL)
)
