WITH billed AS (
    SELECT carrier, if(origin.country = dest.country, 'Domestic', 'Cross-Border') AS route_type,
           shipment_cost AS avg_shipment_cost,
           total_cost AS avg_total_cost,
           cost_amount AS avg_cost_amount,
           abs(shipment_cost - total_cost) AS avg_diff_cost_vs_total,
           abs(shipment_cost - cost_amount) AS avg_diff_cost_vs_amount
    FROM shipments
    JOIN warehouses origin ON origin.warehouse_id = origin_warehouse_id
    JOIN warehouses dest ON dest.warehouse_id = dest_warehouse_id
    WHERE carrier IS NOT NULL AND shipment_cost IS NOT NULL
)
SELECT carrier, route_type, count(*) AS shipment_count,
       (200 * sum(COLUMNS('^avg_')) + sign(sum(COLUMNS('^avg_'))) * count(COLUMNS('^avg_')))::HUGEINT
           // nullif(2 * count(COLUMNS('^avg_')), 0) / 100
FROM billed
GROUP BY 1, 2
ORDER BY 1, 2
