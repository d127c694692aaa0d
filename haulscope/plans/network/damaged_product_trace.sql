WITH RECURSIVE
-- include: plans/dated_shipments.sql
, carried AS (
    FROM shipment_items JOIN dated_shipments USING (shipment_id) SEMI JOIN products USING (product_id)
),
sources AS (
    SELECT product_id, origin_warehouse_id, shipment_date, true
    FROM carried WHERE condition_on_arrival = 'damaged'
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY shipment_date, shipment_id) = 1
),
visits(product_id, warehouse_id, since, is_start) AS (
    FROM sources
    UNION
    SELECT product_id, dest_warehouse_id, min(arrival), false
    FROM visits JOIN carried USING (product_id)
    WHERE origin_warehouse_id = warehouse_id AND dest_warehouse_id IS NOT NULL
      AND shipment_date BETWEEN since AND arrival
    GROUP BY 1, 2
)
SELECT product_id, warehouse_id, min(since) AS exposed_from, bool_or(is_start) AS is_source
FROM visits
GROUP BY 1, 2
