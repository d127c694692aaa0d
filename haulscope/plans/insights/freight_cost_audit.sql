SELECT shipment_id, shipment_cost,
       round(total_weight::DECIMAL(20, 2) * 2.50 * if(origin.country <> dest.country, 1.8, 1.0)
             * CASE WHEN carrier IN ('Quillhaul', 'Brontavex') THEN 1.20
                    WHEN carrier = 'Zephmarq' THEN 1.15 ELSE 1.00 END, 2)::DECIMAL(12, 2) AS tariff_cost,
       abs(shipment_cost - tariff_cost) > 0.10 * tariff_cost AS off_tariff,
       ifnull(abs(total_cost - shipment_cost) > 0.05 * abs(shipment_cost), false) AS total_cost_off,
       ifnull(abs(cost_amount - shipment_cost) > 0.02 * abs(shipment_cost), false) AS cost_amount_off
FROM shipments
JOIN warehouses origin ON origin.warehouse_id = origin_warehouse_id
LEFT JOIN warehouses dest ON dest.warehouse_id = dest_warehouse_id
WHERE dest_warehouse_id IS NOT DISTINCT FROM dest.warehouse_id
  AND carrier IS NOT NULL AND shipment_cost IS NOT NULL AND total_weight > 0
  AND (off_tariff OR total_cost_off OR cost_amount_off)
