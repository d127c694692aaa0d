WITH failures AS (
    SELECT delay_reason, count(*) OVER () AS all_failures
    FROM delivery_events SEMI JOIN shipments USING (shipment_id)
    WHERE event_type = 'failed'
)
SELECT delay_reason, count(*) AS failed_count,
       (20000 * count(*) + all_failures) // (2 * all_failures) / 100 AS pct_of_failures
FROM failures
GROUP BY 1, all_failures
ORDER BY 2 DESC, 1 NULLS LAST
