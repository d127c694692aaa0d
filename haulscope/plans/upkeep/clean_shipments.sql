WITH
-- include: plans/dated_shipments.sql
SELECT shipment_id, arrival AS actual_date,
       CASE WHEN lower(trim(shipment_status, ' ')) IN ('delivered', 'in_transit', 'failed', 'returned')
             AND strlen(shipment_status) = length(shipment_status)
            THEN lower(trim(shipment_status, ' ')) END AS status,
       coalesce(shipment_cost, cost_amount, total_cost) AS freight_cost,
       CASE WHEN origin.city IS NULL OR dest_warehouse_id IS DISTINCT FROM dest.warehouse_id
                THEN 'unknown_warehouse'
            WHEN length(actual_delivery) > 0 AND arrival IS NULL THEN 'unreadable_date'
            WHEN arrival < shipment_date THEN 'impossible_date' END AS problem
FROM dated_shipments
LEFT JOIN warehouses origin ON origin.warehouse_id = origin_warehouse_id
LEFT JOIN warehouses dest ON dest.warehouse_id = dest_warehouse_id
