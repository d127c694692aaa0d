WITH delays AS (
    -- include: plans/dashboard/delay_rate_monthly.sql
), failures AS (
    -- include: plans/dashboard/failed_delivery_rate_monthly.sql
), punctuality AS (
    -- include: plans/dashboard/on_time_rate_monthly.sql
), costs AS (
    -- include: plans/dashboard/cost_trend_monthly.sql
), volumes AS (
    -- include: plans/dashboard/order_volume_monthly.sql
)
SELECT month, delays.total_shipments, delay_pct, failed_pct, on_time_pct,
       median_cost, total_cost_sum, order_count
FROM delays
FULL JOIN failures USING (month)
FULL JOIN punctuality USING (month)
FULL JOIN costs USING (month)
FULL JOIN (SELECT month, sum(order_count)::BIGINT AS order_count FROM volumes GROUP BY month) USING (month)
ORDER BY month
