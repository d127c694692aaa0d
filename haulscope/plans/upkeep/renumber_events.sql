SELECT event_id, shipment_id,
       row_number() OVER (ORDER BY shipment_id, event_timestamp NULLS LAST, event_id) AS new_event_id,
       row_number() OVER (PARTITION BY shipment_id ORDER BY event_timestamp NULLS LAST, event_id)
           AS step_no
FROM delivery_events
