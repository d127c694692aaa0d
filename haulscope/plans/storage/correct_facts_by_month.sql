WITH
-- include: plans/upkeep/current_shipments.sql
, details AS (
    SELECT 'order_shipments' AS table_name, shipment_id FROM order_shipments
    UNION ALL SELECT 'shipment_items', shipment_id FROM shipment_items
    UNION ALL SELECT 'delivery_events', shipment_id FROM delivery_events
), days AS (
    SELECT shipment_id, stored.shipment_date AS old_day, corrected.shipment_date AS day
    FROM current_shipments corrected LEFT JOIN shipments stored USING (shipment_id)
), facts AS (
    SELECT table_name, old_day, day, old_day IS DISTINCT FROM day AS is_changed
    FROM details LEFT JOIN days USING (shipment_id)
    UNION ALL
    SELECT 'shipments', old_day, day,
           shipment_id IN (SELECT shipment_id FROM (FROM current_shipments EXCEPT FROM shipments))
    FROM days
    UNION ALL
    SELECT 'customer_orders', order_date, order_date, false FROM customer_orders
), touched AS (
    SELECT DISTINCT table_name, date_trunc('month', unnest([old_day, day]))::DATE AS month
    FROM facts
    WHERE is_changed
), months AS (
    SELECT table_name, date_trunc('month', day)::DATE AS month, count(*) AS row_count,
           min(day) AS first_day, max(day) AS last_day
    FROM facts
    GROUP BY ALL
)
SELECT months.*, touched.table_name IS NOT NULL AS rewritten
FROM months
LEFT JOIN touched
    ON months.table_name = touched.table_name AND months.month IS NOT DISTINCT FROM touched.month
