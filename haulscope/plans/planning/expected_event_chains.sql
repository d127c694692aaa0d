WITH steps(step_no, least_hours, most_hours) AS (
    VALUES (1, 0, 4), (2, 6, 48), (3, 12, 72), (4, 1, 24), (5, 1, 24)
),
untracked AS (
    SELECT *, least(greatest(ifnull(estimated_delivery - shipment_date, 2), 2), 5) AS last_step
    FROM shipments ANTI JOIN delivery_events USING (shipment_id)
)
SELECT shipment_id, step_no,
       CASE WHEN step_no = 1 THEN 'picked'
            WHEN step_no = last_step
                THEN if(shipment_status IN ('failed', 'returned'), 'failed', 'delivered')
            WHEN step_no = last_step - 1 AND last_step > 3 THEN 'out_for_delivery'
            ELSE 'in_transit' END AS event_type,
       shipment_date + to_hours((sum(least_hours) OVER so_far)::BIGINT) AS earliest_time,
       shipment_date + to_hours((sum(most_hours) OVER so_far)::BIGINT) AS latest_time
FROM untracked JOIN steps ON step_no <= last_step
WINDOW so_far AS (PARTITION BY shipment_id ORDER BY step_no)
