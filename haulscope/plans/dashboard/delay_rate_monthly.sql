WITH flagged AS (
    SELECT shipment_date,
           shipment_id IN (SELECT shipment_id FROM delivery_events WHERE delay_reason <> 'none') AS hit
    FROM shipments
)
SELECT date_trunc('month', shipment_date)::DATE AS month,
       count(*) AS total_shipments,
       sum(hit::INT)::BIGINT AS delayed_shipments,
       (20000 * delayed_shipments + count(*)) // (2 * count(*)) / 100 AS delay_pct
FROM flagged
GROUP BY 1
ORDER BY 1
