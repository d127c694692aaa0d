WITH levels AS (
    SELECT year(shipment_date)::INT AS ship_year,
           CASE WHEN warehouse_id IS NOT NULL THEN 'warehouse' WHEN country IS NOT NULL THEN 'country'
                WHEN region IS NOT NULL THEN 'region' ELSE 'all' END AS scope,
           region, country, warehouse_id, count(*) AS shipment_count,
           ifnull(sum(shipment_cost), 0)::DECIMAL(22, 2) AS spend
    FROM shipments JOIN warehouses ON warehouse_id = origin_warehouse_id
    GROUP BY ship_year, ROLLUP (region, country, warehouse_id)
)
SELECT part.*, part.spend::DOUBLE / nullif(whole.spend, 0)::DOUBLE AS share_of_year
FROM levels part JOIN levels whole ON whole.ship_year = part.ship_year AND whole.scope = 'all'
