WITH
-- include: plans/dated_orders.sql
SELECT 'Past Requested Delivery Date' AS issue,
       count(requested_delivery_date) AS total_orders_checked,
       count(*) FILTER (requested < order_date) AS past_date_count,
       (20000 * past_date_count + total_orders_checked) // nullif(2 * total_orders_checked, 0) / 100
           AS past_date_pct,
       '5%' AS target
FROM dated_orders
