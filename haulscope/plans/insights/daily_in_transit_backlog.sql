WITH
-- include: plans/dated_shipments.sql
, under_way AS (
    SELECT *, unnest(range(shipment_date, if(arrival >= shipment_date, arrival, estimated_delivery),
                           INTERVAL 1 DAY))::DATE AS transit_date
    FROM dated_shipments
)
SELECT origin_warehouse_id, transit_date, count(*) AS shipment_count,
       count(*) FILTER (estimated_delivery < transit_date) AS overdue_count,
       ifnull(sum(total_weight), 0)::DECIMAL(22, 2) AS weight_kg
FROM under_way
GROUP BY 1, 2
