WITH contents AS (
    SELECT shipment_id, count(*) AS lines, sum(quantity) AS quantity, count(sku) AS known_lines,
           sum(quantity::DECIMAL(20) * unit_cost) AS worth
    FROM shipment_items LEFT JOIN products USING (product_id)
    GROUP BY 1
)
SELECT shipment_id, date_trunc('month', shipment_date)::DATE AS month,
       CASE WHEN dest_warehouse_id IS NULL THEN 'Direct'
            WHEN origin.city IS NULL OR dest.city IS NULL THEN 'Unknown'
            ELSE if(origin.country = dest.country, 'Domestic', 'Cross-Border') END AS route_type,
       ifnull(lines, 0) AS item_lines, ifnull(quantity, 0)::BIGINT AS units,
       ifnull(lines - known_lines, 0) AS orphan_lines, ifnull(worth, 0)::DECIMAL(22, 2) AS goods_value,
       (SELECT count(DISTINCT order_id) FROM order_shipments l WHERE l.shipment_id = s.shipment_id)
           AS order_count,
       (SELECT count(*) FROM delivery_events e WHERE e.shipment_id = s.shipment_id) AS event_count,
       shipment_id IN (SELECT shipment_id FROM delivery_events WHERE delay_reason <> 'none')
           AS was_delayed,
       shipment_id IN (SELECT shipment_id FROM delivery_events WHERE event_type = 'failed')
           AS had_failure
FROM shipments s
LEFT JOIN contents USING (shipment_id)
LEFT JOIN warehouses origin ON origin.warehouse_id = origin_warehouse_id
LEFT JOIN warehouses dest ON dest.warehouse_id = dest_warehouse_id
