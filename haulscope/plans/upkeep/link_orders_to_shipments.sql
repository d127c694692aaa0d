WITH wanting AS (
    SELECT order_id, order_date, row_number() OVER (ORDER BY order_date, order_id) - 1 AS i,
           count(*) OVER () AS n
    FROM customer_orders ANTI JOIN order_shipments USING (order_id)
    WHERE order_status IN ('delivered', 'shipped')
),
free AS (
    SELECT shipment_id, shipment_date, row_number() OVER (ORDER BY shipment_date, shipment_id) - 1 AS j
    FROM shipments ANTI JOIN order_shipments USING (shipment_id)
)
SELECT order_id, shipment_id, order_date, shipment_date,
       order_date + ((shipment_date - order_date) // 2)::INT AS fulfillment_date
FROM (SELECT *, i * (SELECT max(j) FROM free) // greatest(n - 1, 1) AS j FROM wanting)
JOIN free USING (j)
