-- Five of the dashboard's monthly views side by side.
SELECT month, delays.total_shipments, delay_pct, failed_pct, on_time_pct,
       median_cost, total_cost_sum, order_count
FROM delay_rate_monthly AS delays
FULL JOIN failed_delivery_rate_monthly USING (month)
FULL JOIN on_time_rate_monthly USING (month)
FULL JOIN cost_trend_monthly USING (month)
FULL JOIN (
    SELECT month, sum(order_count) AS order_count FROM order_volume_monthly GROUP BY month
) USING (month)
ORDER BY month
