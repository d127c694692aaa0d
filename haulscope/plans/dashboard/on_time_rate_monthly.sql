WITH
-- include: plans/dated_shipments.sql
SELECT date_trunc('month', shipment_date)::DATE AS month,
       count(*) AS total_delivered,
       sum((arrival <= estimated_delivery)::INT)::BIGINT AS on_time,
       total_delivered - on_time AS late,
       (20000 * on_time + total_delivered) // (2 * total_delivered) / 100 AS on_time_pct
FROM dated_shipments
WHERE shipment_status = 'delivered' AND arrival >= shipment_date AND estimated_delivery IS NOT NULL
GROUP BY 1
ORDER BY 1
