WITH capacities AS (
    SELECT shipment_id, origin_warehouse_id AS warehouse_id, shipment_date,
           greatest(count(DISTINCT order_id), 1) AS capacity
    FROM shipments LEFT JOIN order_shipments USING (shipment_id)
    GROUP BY ALL
),
seats AS (
    SELECT *,
           row_number() OVER (PARTITION BY warehouse_id ORDER BY shipment_date, shipment_id) AS seat
    FROM (SELECT *, unnest(range(capacity)) FROM capacities)
),
queue AS (
    SELECT order_id, order_date, fulfillment_warehouse_id AS warehouse_id,
           row_number() OVER (PARTITION BY warehouse_id ORDER BY order_date, order_id) AS place
    FROM customer_orders
    WHERE order_status IN ('delivered', 'shipped')
),
first_seats AS (
    SELECT warehouse_id, shipment_date, min(seat) AS first_seat FROM seats GROUP BY ALL
),
seated AS (
    SELECT queue.*,
           if(first_seat IS NULL, NULL, place)
           + max(first_seat - place) OVER (PARTITION BY queue.warehouse_id ORDER BY place) AS seat
    FROM queue ASOF LEFT JOIN first_seats
        ON queue.warehouse_id = first_seats.warehouse_id AND order_date <= shipment_date
)
SELECT order_id, order_date, shipment_id, shipment_date, shipment_date - order_date AS wait_days,
       CASE WHEN warehouse_id IS NULL THEN 'no_warehouse'
            WHEN shipment_id IS NULL THEN 'no_shipment'
            ELSE 'matched' END AS outcome
FROM seated LEFT JOIN seats USING (warehouse_id, seat)
