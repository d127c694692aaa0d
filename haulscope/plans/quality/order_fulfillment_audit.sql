WITH links AS (
    SELECT * FROM order_shipments JOIN shipments USING (shipment_id) JOIN customer_orders USING (order_id)
), findings AS (
    SELECT order_id, 'no_shipment' AS problem, NULL::BIGINT AS shipment_id FROM customer_orders
    WHERE order_status IN ('delivered', 'shipped') AND order_id NOT IN (SELECT order_id FROM links)
    UNION ALL
    SELECT order_id, 'unexpected_shipment', shipment_id FROM links
    WHERE order_status IN ('processing', 'cancelled')
    UNION ALL
    SELECT order_id, 'undelivered_shipment', shipment_id FROM links
    WHERE order_status = 'delivered' AND shipment_status IN ('in_transit', 'failed', 'returned')
    UNION ALL
    SELECT order_id, 'shipped_before_order', shipment_id FROM links WHERE shipment_date < order_date
    UNION ALL
    SELECT order_id, 'packed_out_of_range', shipment_id FROM links
    WHERE (fulfillment_date < order_date AND fulfillment_date < shipment_date)
       OR (fulfillment_date > order_date AND fulfillment_date > shipment_date)
)
SELECT order_id, problem, count(DISTINCT shipment_id) AS shipment_count,
       order_date, order_status, total_amount
FROM findings JOIN customer_orders USING (order_id)
GROUP BY ALL
