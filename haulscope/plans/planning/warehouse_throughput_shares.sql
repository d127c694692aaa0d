WITH sites AS (
    SELECT warehouse_id,
           CASE warehouse_type WHEN 'hub' THEN 0.6 WHEN 'regional' THEN 0.3
                WHEN 'micro-fulfillment' THEN 0.1 ELSE 0 END
           * ifnull(capacity_sqft / nullif(sum(capacity_sqft) OVER (PARTITION BY warehouse_type), 0), 0)
               AS raw_share,
           (SELECT count(*) FROM shipments WHERE origin_warehouse_id = warehouse_id) AS shipment_count
    FROM warehouses
)
SELECT warehouse_id, raw_share / nullif(sum(raw_share) OVER (), 0) AS planned_share, shipment_count,
       shipment_count / nullif(sum(shipment_count) OVER (), 0) AS actual_share
FROM sites
