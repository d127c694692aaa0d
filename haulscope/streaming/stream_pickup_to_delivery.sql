WITH
-- include: plans/timed_events.sql
SELECT pickup.event_id AS picked_event_id, delivery.event_id AS delivered_event_id, shipment_id,
       date_diff('second', pickup.scanned_at, delivery.scanned_at) AS transit_seconds
FROM timed_events pickup JOIN timed_events delivery USING (shipment_id)
WHERE pickup.event_type = 'picked' AND delivery.event_type = 'delivered'
  AND transit_seconds BETWEEN 0 AND 720 * 3600
