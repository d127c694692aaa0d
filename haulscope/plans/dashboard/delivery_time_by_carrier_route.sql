WITH
-- include: plans/dated_shipments.sql
SELECT carrier,
       if(origin.country = dest.country, 'Domestic', 'Cross-Border') AS route_type,
       origin.region AS origin_region,
       dest.region AS dest_region,
       count(*) AS shipment_count,
       (20 * sum(arrival - shipment_date) + count(*)) // (2 * count(*)) / 10 AS avg_delivery_days,
       median(arrival - shipment_date) AS median_delivery_days,
       min(arrival - shipment_date) AS min_days,
       max(arrival - shipment_date) AS max_days
FROM order_shipments
JOIN dated_shipments USING (shipment_id)
JOIN warehouses origin ON origin.warehouse_id = origin_warehouse_id
JOIN warehouses dest ON dest.warehouse_id = dest_warehouse_id
WHERE shipment_status = 'delivered' AND arrival >= shipment_date AND carrier IS NOT NULL
GROUP BY 1, 2, 3, 4
ORDER BY 1, 2, 6, 3, 4
