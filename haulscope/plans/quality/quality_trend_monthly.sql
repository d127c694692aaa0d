WITH
-- include: plans/dated_shipments.sql
, orphans AS (SELECT shipment_id FROM shipment_items ANTI JOIN products USING (product_id))
SELECT date_trunc('month', shipment_date)::DATE AS month, count(*) AS shipment_count,
       avg((carrier IS NULL)::INT) AS null_carrier,
       avg((shipment_id NOT IN (SELECT shipment_id FROM delivery_events))::INT) AS missing_events,
       avg(ifnull(arrival < shipment_date, false)::INT) AS impossible_date,
       avg((shipment_id IN (FROM orphans))::INT) AS has_orphan_item
FROM dated_shipments
GROUP BY 1
ORDER BY 1
