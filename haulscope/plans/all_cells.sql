-- One row for each value of the nine tables, as text, with its column and type.
all_cells AS (
    SELECT table_name, row_id, unnest(cells, recursive := true)
    FROM (
        SELECT 'warehouses' AS table_name, #1 AS row_id,
               [UNPACK((alias(COLUMNS(*)), typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR))] AS row_cells
        FROM warehouses
        UNION ALL SELECT 'products', #1,
               [UNPACK((alias(COLUMNS(*)), typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR))]
        FROM products
        UNION ALL SELECT 'customers', #1,
               [UNPACK((alias(COLUMNS(*)), typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR))]
        FROM customers
        UNION ALL SELECT 'inventory', #1,
               [UNPACK((alias(COLUMNS(*)), typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR))]
        FROM inventory
        UNION ALL SELECT 'customer_orders', #1,
               [UNPACK((alias(COLUMNS(*)), typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR))]
        FROM customer_orders
        UNION ALL SELECT 'shipments', #1,
               [UNPACK((alias(COLUMNS(*)), typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR))]
        FROM shipments
        UNION ALL SELECT 'order_shipments', #1,
               [UNPACK((alias(COLUMNS(*)), typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR))]
        FROM order_shipments
        UNION ALL SELECT 'shipment_items', #1,
               [UNPACK((alias(COLUMNS(*)), typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR))]
        FROM shipment_items
        UNION ALL SELECT 'delivery_events', #1,
               [UNPACK((alias(COLUMNS(*)), typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR))]
        FROM delivery_events
    ), LATERAL (SELECT row_cells::STRUCT(column_name TEXT, data_type TEXT, cell TEXT)[] AS cells)
)
