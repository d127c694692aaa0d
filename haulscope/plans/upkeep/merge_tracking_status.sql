WITH
-- include: plans/timed_events.sql
, last_scans AS (
    FROM timed_events WHERE scanned_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY scanned_at DESC, event_id DESC) = 1
)
SELECT shipment_id, event_id, s.shipment_status AS old_status, event_type AS shipment_status,
       if(event_type = 'delivered', left(event_timestamp, 10), s.actual_delivery) AS actual_delivery
FROM shipments s JOIN last_scans USING (shipment_id)
WHERE ifnull(s.shipment_status, 'in_transit') = 'in_transit' AND event_type IN ('delivered', 'failed')
