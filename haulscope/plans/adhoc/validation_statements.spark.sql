-- The validation checks as stand-alone Spark SQL, to run as they are or to adapt.
-- text_date(text) is the date that a text spells exactly, else null.

CREATE OR REPLACE TEMPORARY FUNCTION pct(part BIGINT, whole BIGINT)
RETURN double(round(try_divide(100.0 * part, whole), 2));

-- name: row_counts
SELECT table_name, row_count, expected
FROM (
    SELECT explode(map(
        'warehouses', (SELECT count(*) FROM warehouses),
        'products', (SELECT count(*) FROM products),
        'customers', (SELECT count(*) FROM customers),
        'inventory', (SELECT count(*) FROM inventory),
        'customer_orders', (SELECT count(*) FROM customer_orders),
        'shipments', (SELECT count(*) FROM shipments),
        'order_shipments', (SELECT count(*) FROM order_shipments),
        'shipment_items', (SELECT count(*) FROM shipment_items),
        'delivery_events', (SELECT count(*) FROM delivery_events)
    )) AS (table_name, row_count)
)
JOIN expected_rows USING (table_name);

-- name: null_rates
WITH filled AS (
    SELECT count(*) AS all_rows,
           map('customer_orders.order_priority', count(order_priority),
               'customer_orders.fulfillment_warehouse_id', count(fulfillment_warehouse_id)) AS counts
    FROM customer_orders
    UNION ALL
    SELECT count(*),
           map('inventory.quantity_on_hand', count(quantity_on_hand),
               'inventory.reorder_level', count(reorder_level))
    FROM inventory
    UNION ALL
    SELECT count(*),
           map('shipments.carrier', count(carrier), 'shipments.shipment_cost', count(shipment_cost))
    FROM shipments
)
SELECT column_check, pct(all_rows - with_value, all_rows) AS null_pct, '3-5%' AS target
FROM filled LATERAL VIEW explode(counts) AS column_check, with_value;

-- name: duplicate_skus
SELECT count_if(holders > 1) AS duplicate_sku_count,
       count(*) AS total_distinct_skus,
       pct(count_if(holders > 1), count(*)) AS duplicate_pct,
       '~2%' AS target
FROM (SELECT count(*) AS holders FROM products GROUP BY sku);

-- name: orphan_products
WITH used AS (SELECT product_id, count(*) AS lines FROM shipment_items GROUP BY product_id),
tally AS (
    SELECT zeroifnull(sum(if(sku IS NULL, lines, 0))) AS orphaned_count,
           zeroifnull(sum(lines)) AS total_items
    FROM used LEFT JOIN products USING (product_id)
)
SELECT *, pct(orphaned_count, total_items) AS orphaned_pct, '8-10%' AS target FROM tally;

-- name: impossible_dates
WITH dated AS (
    SELECT text_date(actual_delivery) < shipment_date AS too_early
    FROM shipments
    WHERE actual_delivery <> ''
),
tally AS (SELECT count_if(too_early) AS impossible_count, count(*) AS total_with_actual FROM dated)
SELECT *, pct(impossible_count, total_with_actual) AS impossible_pct, '~5%' AS target FROM tally;

-- name: missing_events
WITH scanned AS (SELECT shipment_id, count(*) AS scans FROM delivery_events GROUP BY shipment_id),
tally AS (
    SELECT count(*) - count(scans) AS missing_count, count(*) AS total_shipments
    FROM shipments LEFT JOIN scanned USING (shipment_id)
)
SELECT *, pct(missing_count, total_shipments) AS missing_pct, '~15%' AS target FROM tally;

-- name: weight_mismatches
WITH contents AS (
    SELECT shipment_id, sum(quantity * weight_kg) AS kg
    FROM shipment_items JOIN products USING (product_id)
    GROUP BY shipment_id
    HAVING kg > 0
),
tally AS (
    SELECT count_if(100 * abs(total_weight - kg) > kg) AS mismatched_count,
           count(total_weight) AS total_comparable
    FROM shipments JOIN contents USING (shipment_id)
)
SELECT *, pct(mismatched_count, total_comparable) AS mismatch_pct, '~10%' AS target FROM tally;

-- name: negative_inventory
WITH tally AS (
    SELECT count_if(quantity_on_hand < 0) AS negative_count, count(quantity_on_hand) AS total_with_qty
    FROM inventory
)
SELECT *, pct(negative_count, total_with_qty) AS negative_pct, '~3%' AS target FROM tally;

-- name: past_requested_dates
WITH dated AS (
    SELECT text_date(requested_delivery_date) < order_date AS too_early
    FROM customer_orders
    WHERE requested_delivery_date <> ''
),
tally AS (SELECT count_if(too_early) AS past_count, count(*) AS total_with_rdd FROM dated)
SELECT *, pct(past_count, total_with_rdd) AS past_rdd_pct, '~5%' AS target FROM tally;
