WITH
-- include: plans/timed_events.sql
, moments AS (
    SELECT shipment_id, scanned_at, bool_or(event_type IN ('delivered', 'failed')) AS closes
    FROM timed_events WHERE scanned_at IS NOT NULL
    GROUP BY 1, 2
)
SELECT shipment_id, scanned_at AS silent_since, lead(scanned_at) OVER journey AS resumed_at
FROM moments
WINDOW journey AS (PARTITION BY shipment_id ORDER BY scanned_at)
QUALIFY NOT bool_or(closes) OVER journey
    AND ifnull(resumed_at, max(scanned_at) OVER ()) > scanned_at + INTERVAL 168 HOUR
