-- The row counts of a complete extract.
expected_rows(table_name, expected) AS (
    VALUES ('warehouses', 50::BIGINT), ('products', 10000), ('customers', 50000),
           ('inventory', 25000), ('customer_orders', 500000), ('shipments', 800000),
           ('order_shipments', 500000), ('shipment_items', 2000000), ('delivery_events', 1500000)
)
