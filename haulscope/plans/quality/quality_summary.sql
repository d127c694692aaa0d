WITH rates(issue, actual_pct, target, middle) AS (
    SELECT 'Orphaned Product IDs', orphaned_pct, target, 9 FROM (
        -- include: plans/quality/quality_orphan_products.sql
    )
    UNION ALL SELECT issue, impossible_pct, target, 5 FROM (
        -- include: plans/quality/quality_impossible_dates.sql
    )
    UNION ALL SELECT issue, past_date_pct, target, 5 FROM (
        -- include: plans/quality/quality_past_requested_dates.sql
    )
    UNION ALL SELECT 'Shipments Missing Events', missing_pct, target, 15 FROM (
        -- include: plans/quality/quality_missing_events.sql
    )
    UNION ALL SELECT issue, negative_pct, target, 3 FROM (
        -- include: plans/quality/quality_negative_inventory.sql
    )
    UNION ALL SELECT issue, duplicate_pct, target, 2 FROM (
        -- include: plans/quality/quality_duplicate_skus.sql
    )
)
SELECT issue, actual_pct, target,
       if(actual_pct BETWEEN middle - 3 AND middle + 3, 'PASS', 'REVIEW') AS status
FROM rates
ORDER BY 1
