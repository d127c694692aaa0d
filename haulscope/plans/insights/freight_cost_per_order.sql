-- Dealing out a cost cent by cent gives the i-th of n orders (cents + n - i) // n.
WITH pairs AS (
    SELECT order_id, (shipment_cost * 100)::BIGINT AS cents,
           count(*) OVER (PARTITION BY shipment_id) AS n,
           rank() OVER (PARTITION BY shipment_id ORDER BY order_id) AS i
    FROM (SELECT DISTINCT order_id, shipment_id FROM order_shipments)
    JOIN customer_orders USING (order_id)
    JOIN shipments USING (shipment_id)
    WHERE shipment_cost IS NOT NULL
)
SELECT order_id, count(*) AS shipment_count, count(*) FILTER (n > 1) AS shared_count,
       (sum(sign(cents) * ((abs(cents) + n - i) // n))::BIGINT * 0.01)::DECIMAL(22, 2) AS freight_cost
FROM pairs
GROUP BY 1
