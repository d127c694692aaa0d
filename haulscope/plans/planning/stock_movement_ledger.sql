WITH counts AS (
    SELECT *, try_strptime(last_updated, '%Y-%m-%d %H:%M:%S') AS counted_at FROM inventory
    WHERE regexp_full_match(last_updated, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND last_updated >= '0001'
), openings AS (
    SELECT warehouse_id, product_id, counted_at::DATE AS opened, quantity_on_hand FROM counts
    WHERE counted_at IS NOT NULL AND quantity_on_hand IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY warehouse_id, product_id ORDER BY counted_at DESC, inventory_id DESC) = 1
), lines AS (
    SELECT *, CASE WHEN regexp_full_match(actual_delivery, '\d{4}-\d\d-\d\d')
                   THEN try_cast(actual_delivery AS DATE) END AS arrival
    FROM shipment_items JOIN shipments USING (shipment_id)
    WHERE quantity > 0
), movements AS (
    SELECT origin_warehouse_id AS warehouse_id, product_id, shipment_date AS ledger_date,
           0 AS units_in, quantity AS units_out
    FROM lines
    UNION ALL
    SELECT dest_warehouse_id, product_id, arrival, quantity, 0 FROM lines
    WHERE shipment_status = 'delivered' AND arrival >= shipment_date
), days AS (
    SELECT warehouse_id, product_id, ledger_date, quantity_on_hand,
           sum(units_in)::BIGINT AS units_in, sum(units_out)::BIGINT AS units_out
    FROM movements JOIN openings USING (warehouse_id, product_id)
    WHERE ledger_date > opened
    GROUP BY ALL
    UNION ALL
    SELECT warehouse_id, product_id, opened, quantity_on_hand, 0, 0 FROM openings
)
SELECT warehouse_id, product_id, ledger_date, units_in, units_out,
       (quantity_on_hand + sum(units_in - units_out) OVER so_far)::BIGINT AS balance,
       balance <= 0 AS is_stockout
FROM days
WINDOW so_far AS (PARTITION BY warehouse_id, product_id ORDER BY ledger_date)
