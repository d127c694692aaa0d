WITH
-- include: plans/quality/critical_cells.sql
,
-- include: plans/dated_shipments.sql
,
-- include: plans/dated_orders.sql
, counts(check_name, lo, hi, bad_count, total_count) AS (
    SELECT 'null_' || column_name, 2::DOUBLE, 6::DOUBLE, count(*) FILTER (is_null), count(is_null)
    FROM critical_cells GROUP BY 1
    UNION ALL
    SELECT 'duplicate_skus', 1, 3, count(*) FILTER (copy_no = 2), count(*) FILTER (copy_no = 1)
    FROM (SELECT row_number() OVER (PARTITION BY sku) AS copy_no FROM products)
    UNION ALL
    SELECT 'orphan_products', 7, 11, count(*) - count(sku), count(*)
    FROM shipment_items LEFT JOIN products USING (product_id)
    UNION ALL
    SELECT 'impossible_dates', 3.5, 6.5, count(*) FILTER (arrival < shipment_date), count(*)
    FROM dated_shipments WHERE length(actual_delivery) > 0
    UNION ALL
    SELECT 'past_requested_dates', 3.5, 6.5, count(*) FILTER (requested < order_date), count(*)
    FROM dated_orders WHERE length(requested_delivery_date) > 0
    UNION ALL
    SELECT 'missing_events', 12, 18,
           count(*) FILTER (shipment_id NOT IN (SELECT shipment_id FROM delivery_events)), count(*)
    FROM shipments
    UNION ALL
    SELECT 'weight_mismatches', 7, 13,
           count(*) FILTER (total_weight NOT BETWEEN 0.99 * kg AND 1.01 * kg), count(total_weight)
    FROM (
        SELECT shipment_id, total_weight, sum(quantity::DECIMAL(20) * weight_kg) AS kg
        FROM shipments JOIN shipment_items USING (shipment_id) JOIN products USING (product_id)
        GROUP BY 1, 2 HAVING kg > 0
    )
    UNION ALL
    SELECT 'negative_inventory', 1.5, 4.5, count(*) FILTER (quantity_on_hand < 0),
           count(quantity_on_hand)
    FROM inventory
),
outcomes AS (
    SELECT check_name, bad_count, total_count,
           ifnull((20000 * bad_count + total_count) // nullif(2 * total_count, 0), 0) / 100 AS pct,
           lo, hi, pct BETWEEN lo AND hi AS passed
    FROM counts
)
SELECT *, if(bool_and(passed) OVER (), 'ALL CHECKS PASSED',
             count(*) FILTER (NOT passed) OVER () || ' CHECK(S) FAILED') AS verdict
FROM outcomes
