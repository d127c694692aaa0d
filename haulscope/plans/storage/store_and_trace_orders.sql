WITH
-- include: plans/timed_events.sql
,
carried AS (
    SELECT DISTINCT order_id, shipment_id, shipment_date, carrier
    FROM customer_orders JOIN order_shipments USING (order_id) JOIN shipments USING (shipment_id)
),
loads AS (SELECT shipment_id, sum(quantity)::BIGINT AS units FROM shipment_items GROUP BY ALL),
milestones AS (
    SELECT order_id, 'ordered' AS milestone, order_date::TIMESTAMP AS happened_at,
           NULL::BIGINT AS shipment_id, NULL::BIGINT AS event_id, order_status AS detail,
           NULL::BIGINT AS units
    FROM customer_orders
    UNION ALL
    SELECT order_id, 'shipped', shipment_date, shipment_id, NULL, carrier, coalesce(units, 0)
    FROM carried LEFT JOIN loads USING (shipment_id)
    UNION ALL
    SELECT order_id, 'scanned', scanned_at, shipment_id, event_id, event_type, NULL
    FROM carried JOIN timed_events USING (shipment_id)
)
SELECT order_id,
       row_number() OVER (
           PARTITION BY order_id
           ORDER BY happened_at NULLS LAST, shipment_id NULLS FIRST, event_id NULLS FIRST
       ) AS step_no,
       * EXCLUDE (order_id)
FROM milestones
