WITH
-- include: plans/dated_shipments.sql
SELECT order_priority, customer_type, count(*) AS order_count,
       (20 * sum(arrival - order_date) + count(*)) // (2 * count(*)) / 10 AS avg_fulfillment_days,
       median(arrival - order_date) AS median_days,
       round(quantile_cont(arrival - order_date, 0.95)::DECIMAL(18, 4), 1)::DOUBLE AS p95_days,
       min(arrival - order_date) AS min_days,
       max(arrival - order_date) AS max_days
FROM order_shipments
JOIN dated_shipments USING (shipment_id)
JOIN customer_orders USING (order_id)
JOIN customers USING (customer_id)
WHERE shipment_status = 'delivered' AND arrival >= order_date AND order_priority IS NOT NULL
GROUP BY 1, 2
ORDER BY 1, 2
