WITH
-- include: plans/dated_shipments.sql
SELECT date_trunc('month', order_date)::DATE AS month, order_priority, count(*) AS order_count,
       (20 * sum(arrival - order_date) + count(*)) // (2 * count(*)) / 10 AS avg_fulfillment_days
FROM order_shipments
JOIN dated_shipments USING (shipment_id)
JOIN customer_orders USING (order_id)
WHERE shipment_status = 'delivered' AND arrival >= order_date AND order_priority IS NOT NULL
GROUP BY 1, 2
ORDER BY 1, 2
