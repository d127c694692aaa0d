WITH
-- include: plans/all_cells.sql
, forms(column_name, suffix) AS (
    VALUES ('operational_since', ' 00:00:00'), ('requested_delivery_date', ' 00:00:00'),
           ('actual_delivery', ' 00:00:00'),
           ('create_date', ''), ('last_updated', ''), ('event_timestamp', '')
),
texts AS (
    SELECT column_name, row_id, cell, cell || suffix AS spelt,
           CASE WHEN try_cast(spelt AS TIMESTAMP)::VARCHAR = spelt AND length(spelt) = 19
                THEN try_cast(spelt AS TIMESTAMP) END AS moment
    FROM forms LEFT JOIN all_cells USING (column_name)
)
SELECT column_name, count(row_id) - count(cell) AS null_count,
       count(*) FILTER (cell = '') AS empty_count, count(moment) AS readable_count,
       count(cell) - empty_count - readable_count AS unreadable_count,
       min(moment) AS earliest, max(moment) AS latest
FROM texts
GROUP BY 1
