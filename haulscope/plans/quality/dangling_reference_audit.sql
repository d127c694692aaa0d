WITH
-- include: plans/all_cells.sql
, pointers(reference_name, target) AS (
    VALUES ('inventory.warehouse_id', 'warehouses'),
           ('inventory.product_id', 'products'),
           ('customer_orders.customer_id', 'customers'),
           ('customer_orders.fulfillment_warehouse_id', 'warehouses'),
           ('shipments.origin_warehouse_id', 'warehouses'),
           ('shipments.dest_warehouse_id', 'warehouses'),
           ('order_shipments.order_id', 'customer_orders'),
           ('order_shipments.shipment_id', 'shipments'),
           ('shipment_items.shipment_id', 'shipments'),
           ('shipment_items.product_id', 'products'),
           ('delivery_events.shipment_id', 'shipments')
),
known AS (SELECT DISTINCT table_name AS target, row_id::VARCHAR AS cell, true AS found FROM all_cells)
SELECT reference_name, count(cell) AS checked_rows, count(cell) - count(found) AS orphan_rows,
       count(DISTINCT cell) FILTER (found IS NULL) AS orphan_ids
FROM pointers
LEFT JOIN all_cells ON reference_name = table_name || '.' || column_name
LEFT JOIN known USING (target, cell)
GROUP BY 1
