WITH
-- include: plans/timed_events.sql
SELECT scanned_at::DATE AS event_date, ifnull(region, 'Unknown') AS origin_region,
       count(*) AS event_count, count(*) FILTER (delay_reason <> 'none') AS delay_count,
       count(*) FILTER (event_type = 'failed') AS failed_count
FROM timed_events
LEFT JOIN shipments USING (shipment_id)
LEFT JOIN warehouses ON warehouse_id = origin_warehouse_id
WHERE scanned_at IS NOT NULL
GROUP BY 1, 2
