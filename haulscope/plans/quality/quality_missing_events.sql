SELECT 'Shipments Missing Delivery Events' AS issue, count(*) AS total_shipments,
       count(*) FILTER (shipment_id NOT IN (SELECT shipment_id FROM delivery_events)) AS missing_count,
       (20000 * count(*) FILTER (shipment_id NOT IN (SELECT shipment_id FROM delivery_events))
           + count(*)) // nullif(2 * count(*), 0) / 100 AS missing_pct,
       '15%' AS target
FROM shipments
