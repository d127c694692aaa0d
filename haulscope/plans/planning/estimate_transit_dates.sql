WITH routed AS (
    SELECT shipments.*,
           CASE WHEN origin.country <> dest.country THEN if(origin.warehouse_type = 'regional', 3.25, 2)
                ELSE if(origin.warehouse_type = 'regional', 1.3, 1) END AS factor
    FROM shipments
    JOIN warehouses origin ON origin.warehouse_id = origin_warehouse_id
    LEFT JOIN warehouses dest ON dest.warehouse_id = dest_warehouse_id
    WHERE dest_warehouse_id IS NOT DISTINCT FROM dest.warehouse_id
)
SELECT shipment_id, shipment_date + round_even(3 * factor, 0)::INT AS earliest_date,
       shipment_date + round_even(5 * factor, 0)::INT AS latest_date,
       estimated_delivery BETWEEN earliest_date AND latest_date AS promise_in_window
FROM routed
