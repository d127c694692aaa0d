WITH
-- include: plans/upkeep/current_shipments.sql
SELECT month, total_delivered, on_time, on_time_pct
FROM (
    WITH shipments AS (FROM current_shipments)
    FROM (
        -- include: plans/dashboard/on_time_rate_monthly.sql
    )
)
