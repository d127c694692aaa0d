WITH
-- include: plans/dated_shipments.sql
,
-- include: plans/dated_orders.sql
, judged AS (
    SELECT order_id, order_date,
           bool_and(shipment_status IS NOT DISTINCT FROM 'delivered') AS delivered,
           delivered AND bool_and(ifnull(arrival BETWEEN order_date AND requested, false)) AS on_time,
           bool_or(shipment_id IN (
               SELECT shipment_id FROM shipment_items
               WHERE condition_on_arrival IN ('damaged', 'missing'))) AS spoiled
    FROM dated_orders JOIN order_shipments USING (order_id) JOIN dated_shipments USING (shipment_id)
    WHERE requested >= order_date
    GROUP BY 1, 2
)
SELECT date_trunc('month', order_date)::DATE AS month, count(*) AS order_count,
       count(*) FILTER (delivered) AS delivered_orders, count(*) FILTER (on_time) AS on_time_orders,
       count(*) FILTER (on_time AND NOT spoiled) AS perfect_orders,
       perfect_orders / order_count AS perfect_share
FROM judged
GROUP BY 1
