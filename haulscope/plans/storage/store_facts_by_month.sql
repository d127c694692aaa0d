WITH days AS (
    SELECT 'customer_orders' AS table_name, order_date AS day, count(*) AS row_count,
           min(order_id) AS min_id, max(order_id) AS max_id,
           8 * count(*) - (count(order_id) + count(customer_id) + count(order_date) +
               count(order_priority) + count(requested_delivery_date) +
               count(fulfillment_warehouse_id) + count(order_status) + count(total_amount)) AS nulls
    FROM customer_orders
    GROUP BY ALL
    UNION ALL
    SELECT 'shipments', shipment_date, count(*),
           min(shipment_id), max(shipment_id),
           12 * count(*) - (count(shipment_id) + count(origin_warehouse_id) +
               count(dest_warehouse_id) + count(shipment_date) + count(carrier) +
               count(estimated_delivery) + count(actual_delivery) + count(shipment_status) +
               count(total_weight) + count(shipment_cost) + count(total_cost) +
               count(cost_amount))
    FROM shipments
    GROUP BY ALL
    UNION ALL
    SELECT 'order_shipments', shipment_date, count(*),
           min(order_shipment_id), max(order_shipment_id),
           4 * count(*) - (count(order_shipment_id) + count(order_id) + count(shipment_id) +
               count(fulfillment_date))
    FROM order_shipments LEFT JOIN shipments USING (shipment_id)
    GROUP BY ALL
    UNION ALL
    SELECT 'shipment_items', shipment_date, count(*),
           min(shipment_item_id), max(shipment_item_id),
           5 * count(*) - (count(shipment_item_id) + count(shipment_id) + count(product_id) +
               count(quantity) + count(condition_on_arrival))
    FROM shipment_items LEFT JOIN shipments USING (shipment_id)
    GROUP BY ALL
    UNION ALL
    SELECT 'delivery_events', shipment_date, count(*),
           min(event_id), max(event_id),
           6 * count(*) - (count(event_id) + count(shipment_id) + count(event_type) +
               count(event_timestamp) + count(location) + count(delay_reason))
    FROM delivery_events LEFT JOIN shipments USING (shipment_id)
    GROUP BY ALL
)
SELECT table_name, date_trunc('month', day)::DATE AS month, sum(row_count)::BIGINT AS row_count,
       sum(nulls)::BIGINT AS null_values, min(min_id) AS min_id, max(max_id) AS max_id,
       sum(if(day BETWEEN '2024-02-10' AND '2024-11-20', row_count, 0))::BIGINT AS rows_in_range
FROM days
GROUP BY ALL
