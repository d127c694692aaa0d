WITH
-- include: plans/all_cells.sql
, categories(column_name, allowed) AS (
    VALUES ('warehouse_type', ['hub', 'regional', 'micro-fulfillment']),
           ('region', ['Americas', 'Europe', 'Asia-Pacific']),
           ('customer_type', ['B2B', 'B2C']),
           ('account_status', ['active', 'suspended', 'closed']),
           ('stock_status', ['in_stock', 'low_stock', 'out_of_stock']),
           ('order_priority', ['standard', 'express', 'critical']),
           ('order_status', ['delivered', 'shipped', 'processing', 'cancelled']),
           ('shipment_status', ['delivered', 'in_transit', 'failed', 'returned']),
           ('condition_on_arrival', ['good', 'damaged', 'missing']),
           ('event_type', ['picked', 'in_transit', 'out_for_delivery', 'delivered', 'failed']),
           ('delay_reason', ['weather', 'customs', 'capacity', 'address_issue', 'none'])
)
SELECT table_name, column_name, cell AS bad_value, count(*) AS row_count,
       any_value(list_filter(allowed, lambda v: lower(v) = lower(trim(cell, ' '))
                                                AND strlen(cell) = length(cell))[1]) AS suggested_value
FROM all_cells JOIN categories USING (column_name)
WHERE NOT list_contains(allowed, cell)
GROUP BY 1, 2, 3
