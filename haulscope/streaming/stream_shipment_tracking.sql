WITH
-- include: plans/timed_events.sql
SELECT shipment_id, event_type AS last_event_type, scanned_at AS last_event_time,
       location AS last_location, count(*) OVER shipment AS event_count,
       ifnull(bool_or(delay_reason <> 'none') OVER shipment, false) AS was_delayed
FROM timed_events
WINDOW shipment AS (PARTITION BY shipment_id)
QUALIFY row_number() OVER (shipment ORDER BY scanned_at DESC NULLS LAST, event_id DESC) = 1
