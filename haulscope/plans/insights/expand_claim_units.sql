SELECT shipment_item_id, unnest(generate_series(1, quantity))::INT AS unit_no, shipment_id,
       product_id, unit_cost
FROM shipment_items LEFT JOIN products USING (product_id)
WHERE condition_on_arrival IN ('damaged', 'missing')
