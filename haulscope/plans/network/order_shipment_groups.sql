WITH RECURSIVE neighbours AS (
    SELECT DISTINCT a.order_id, b.order_id AS neighbour
    FROM order_shipments a JOIN order_shipments b USING (shipment_id)
),
reach(order_id, start) AS (
    SELECT order_id, order_id FROM order_shipments
    UNION
    SELECT neighbour, start FROM reach JOIN neighbours USING (order_id) WHERE start < neighbour
),
grouped AS (SELECT order_id, min(start) AS group_id FROM reach GROUP BY 1),
sizes AS (
    SELECT group_id, count(DISTINCT order_id) AS group_orders,
           count(DISTINCT shipment_id) AS group_shipments
    FROM grouped JOIN order_shipments USING (order_id)
    GROUP BY 1
)
FROM grouped JOIN sizes USING (group_id)
