WITH delays AS (
    SELECT delay_reason, if(origin.country = dest.country, 'Domestic', 'Cross-Border') AS route_type,
           count(*) OVER () AS all_delays
    FROM delivery_events
    JOIN shipments USING (shipment_id)
    JOIN warehouses origin ON origin.warehouse_id = origin_warehouse_id
    JOIN warehouses dest ON dest.warehouse_id = dest_warehouse_id
    WHERE delay_reason <> 'none'
)
SELECT delay_reason, route_type, count(*) AS event_count,
       (20000 * count(*) + all_delays) // (2 * all_delays) / 100 AS pct_of_total
FROM delays
GROUP BY 1, 2, all_delays
ORDER BY 3 DESC, 1, 2
