WITH
-- include: plans/timed_events.sql
, scans AS (
    FROM timed_events WHERE scanned_at IS NOT NULL
    QUALIFY event_id = min(event_id) OVER (PARTITION BY shipment_id, event_type, scanned_at)
),
steps AS (
    SELECT lag(event_type) OVER journey AS from_type, event_type AS to_type,
           date_diff('second', lag(scanned_at) OVER journey, scanned_at) / 3600 AS hours
    FROM scans
    WINDOW journey AS (PARTITION BY shipment_id ORDER BY scanned_at, event_id)
)
SELECT from_type, to_type, count(*) AS transition_count, avg(hours) AS avg_hours,
       median(hours) AS median_hours, quantile_cont(hours, 0.95) AS p95_hours
FROM steps
WHERE from_type IS NOT NULL
GROUP BY 1, 2
