WITH dated AS (SELECT shipment_id, shipment_date AS day FROM shipments),
daily AS (SELECT day, count(*) AS shipment_count FROM dated GROUP BY day),
placed AS (SELECT order_date AS day, count(*) AS orders FROM customer_orders GROUP BY 1),
carried AS (
    SELECT day, count(DISTINCT order_id) AS orders
    FROM order_shipments JOIN dated USING (shipment_id)
    GROUP BY day
),
loaded AS (
    SELECT day, sum(quantity) AS total,
           sum(quantity) FILTER (condition_on_arrival IN ('damaged', 'missing')) AS claimable
    FROM shipment_items JOIN dated USING (shipment_id)
    WHERE quantity > 0
    GROUP BY day
),
scanned AS (
    SELECT day, count(DISTINCT shipment_id) AS tracked,
           count(DISTINCT shipment_id) FILTER (delay_reason <> 'none') AS delayed,
           count(DISTINCT shipment_id) FILTER (event_type = 'failed') AS failed
    FROM delivery_events JOIN dated USING (shipment_id)
    GROUP BY day
)
SELECT day, shipment_count,
       coalesce(placed.orders, 0) AS orders_placed,
       coalesce(carried.orders, 0) AS orders_carried,
       coalesce(total, 0)::BIGINT AS units,
       coalesce(claimable, 0)::BIGINT AS claimable_units,
       coalesce(tracked, 0) AS tracked_shipments,
       coalesce(delayed, 0) AS delayed_shipments,
       coalesce(failed, 0) AS failed_shipments
FROM daily
LEFT JOIN placed USING (day)
LEFT JOIN carried USING (day)
LEFT JOIN loaded USING (day)
LEFT JOIN scanned USING (day)
ORDER BY shipment_count DESC, day
LIMIT 10
