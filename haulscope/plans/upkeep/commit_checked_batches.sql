WITH checked AS (
    SELECT batch_id,
           shipment_id IS NULL OR origin_warehouse_id IS NULL OR shipment_date IS NULL
               AS is_missing,
           length(carrier) > 30 OR length(actual_delivery) > 20 OR length(shipment_status) > 20
               AS is_too_long,
           count(shipment_id) OVER (PARTITION BY batch_id, shipment_id) > 1 AS is_repeated
    FROM staged_shipments
),
batches AS (
    SELECT batch_id, count(*) AS row_count,
           count(*) FILTER (is_missing) AS missing_required_rows,
           count(*) FILTER (is_too_long) AS too_long_rows,
           count(*) FILTER (is_repeated) AS repeated_key_rows,
           missing_required_rows + too_long_rows + repeated_key_rows = 0 AS accepted
    FROM checked
    GROUP BY batch_id
),
versions AS (
    SELECT batch_id, cost,
           lag(cost) OVER (PARTITION BY shipment_id ORDER BY batch_id NULLS FIRST) AS old_cost
    FROM (
        SELECT NULL AS batch_id, shipment_id, coalesce(shipment_cost, 0) AS cost FROM shipments
        UNION ALL
        SELECT batch_id, shipment_id, coalesce(shipment_cost, 0)
        FROM staged_shipments JOIN batches USING (batch_id)
        WHERE accepted
    )
),
effects AS (
    SELECT batch_id, count(cost) - count(old_cost) AS rows_inserted,
           count(old_cost) AS rows_replaced,
           coalesce(sum(cost), 0) - coalesce(sum(old_cost), 0) AS added_cost
    FROM batches LEFT JOIN versions USING (batch_id)
    GROUP BY batch_id
)
SELECT batches.*, rows_inserted, rows_replaced,
       ((SELECT count(*) FROM shipments) + sum(rows_inserted) OVER so_far)::BIGINT AS table_rows,
       ((SELECT coalesce(sum(shipment_cost), 0) FROM shipments) + sum(added_cost) OVER so_far)
           ::DECIMAL(22, 2) AS table_cost
FROM batches JOIN effects USING (batch_id)
WINDOW so_far AS (ORDER BY batch_id)
