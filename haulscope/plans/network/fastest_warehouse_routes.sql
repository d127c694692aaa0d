WITH RECURSIVE
-- include: plans/dated_shipments.sql
, lanes AS (
    SELECT origin_warehouse_id AS start, dest_warehouse_id AS stop,
           median(arrival - shipment_date) AS days
    FROM dated_shipments
    WHERE shipment_status = 'delivered' AND arrival >= shipment_date AND start <> stop
      AND origin_warehouse_id IN (SELECT warehouse_id FROM warehouses)
      AND dest_warehouse_id IN (SELECT warehouse_id FROM warehouses)
    GROUP BY 1, 2
),
walks(start, stop, legs, days) AS (
    SELECT start, stop, 1, days FROM lanes
    UNION ALL
    SELECT walks.start, lanes.stop, legs + 1, min(walks.days + lanes.days)
    FROM walks JOIN lanes ON lanes.start = walks.stop
    WHERE legs < (SELECT count(*) FROM warehouses)
    GROUP BY 1, 2, 3
)
SELECT start AS from_warehouse_id, stop AS to_warehouse_id, walks.days AS route_days, legs,
       lanes.days AS direct_days
FROM walks LEFT JOIN lanes USING (start, stop)
WHERE start <> stop
QUALIFY row_number() OVER (PARTITION BY start, stop ORDER BY walks.days, legs) = 1
