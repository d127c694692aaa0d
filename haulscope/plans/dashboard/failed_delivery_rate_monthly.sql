WITH flagged AS (
    SELECT shipment_date,
           shipment_id IN (SELECT shipment_id FROM delivery_events WHERE event_type = 'failed') AS hit
    FROM shipments
)
SELECT date_trunc('month', shipment_date)::DATE AS month,
       count(*) AS total_shipments,
       sum(hit::INT)::BIGINT AS failed_shipments,
       (20000 * failed_shipments + count(*)) // (2 * count(*)) / 100 AS failed_pct
FROM flagged
GROUP BY 1
ORDER BY 1
