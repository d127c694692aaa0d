WITH
-- include: plans/quality/expected_rows.sql
, all_rows(listed_in) AS (
    SELECT 'warehouses' FROM warehouses UNION ALL SELECT 'products' FROM products
    UNION ALL SELECT 'customers' FROM customers UNION ALL SELECT 'inventory' FROM inventory
    UNION ALL SELECT 'customer_orders' FROM customer_orders
    UNION ALL SELECT 'shipments' FROM shipments
    UNION ALL SELECT 'order_shipments' FROM order_shipments
    UNION ALL SELECT 'shipment_items' FROM shipment_items
    UNION ALL SELECT 'delivery_events' FROM delivery_events
),
counts AS (
    SELECT table_name, count(listed_in) AS row_count, expected
    FROM expected_rows LEFT JOIN all_rows ON listed_in = table_name
    GROUP BY ALL
)
SELECT *, row_count <> expected AS differs
FROM (FROM counts UNION ALL SELECT 'TOTAL', sum(row_count)::BIGINT, sum(expected)::BIGINT FROM counts)
