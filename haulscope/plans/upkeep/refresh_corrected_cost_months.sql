WITH
-- include: plans/upkeep/current_shipments.sql
, touched AS (
    SELECT date_trunc('month', shipment_date)::DATE
    FROM (FROM shipments UNION ALL FROM current_shipments)
    SEMI JOIN shipment_corrections USING (shipment_id)
)
SELECT month, shipment_count, total_cost_sum, median_cost, month IN (FROM touched) AS refreshed
FROM (
    WITH shipments AS (FROM current_shipments)
    FROM (
        -- include: plans/dashboard/cost_trend_monthly.sql
    )
)
