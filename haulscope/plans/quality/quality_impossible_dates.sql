WITH
-- include: plans/dated_shipments.sql
SELECT 'Impossible Delivery Dates' AS issue, count(actual_delivery) AS total_with_actual,
       count(*) FILTER (arrival < shipment_date) AS impossible_count,
       (20000 * impossible_count + total_with_actual) // nullif(2 * total_with_actual, 0) / 100
           AS impossible_pct,
       '5%' AS target
FROM dated_shipments
