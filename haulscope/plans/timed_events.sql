-- Scans with their time: a text counts if printing its time gives the text back.
timed_events AS (
    SELECT *, CASE WHEN try_cast(event_timestamp AS TIMESTAMP)::VARCHAR = event_timestamp
                    AND length(event_timestamp) = 19
                   THEN try_cast(event_timestamp AS TIMESTAMP) END AS scanned_at
    FROM delivery_events
)
