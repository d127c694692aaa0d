WITH
-- include: plans/dated_shipments.sql
, detailed AS (
    SELECT *, shipment_cost > 0 AND total_weight > 0 AS priced,
           shipment_id IN (SELECT shipment_id FROM delivery_events WHERE event_type = 'failed') AS failed,
           (SELECT count(*) FROM shipment_items i WHERE i.shipment_id = s.shipment_id) AS lines,
           (SELECT count(*) FROM shipment_items i
            WHERE i.shipment_id = s.shipment_id AND condition_on_arrival = 'damaged') AS damaged
    FROM dated_shipments s
    WHERE carrier IS NOT NULL
),
scores AS (
    SELECT date_trunc('quarter', shipment_date)::DATE AS quarter, carrier, count(*) AS shipment_count,
           avg((arrival <= estimated_delivery)::DOUBLE)
               FILTER (shipment_status = 'delivered' AND arrival >= shipment_date) AS on_time_share,
           avg(failed::DOUBLE) AS failed_share,
           sum(damaged) / nullif(sum(lines), 0) AS damaged_share,
           (sum(shipment_cost) FILTER (priced))::DOUBLE / sum(total_weight) FILTER (priced) AS cost_per_kg
    FROM detailed
    GROUP BY 1, 2
)
SELECT *, CASE WHEN on_time_share IS NOT NULL THEN (
              SELECT 1 + count(*)::INT FROM scores better
              WHERE better.quarter = scores.quarter AND better.on_time_share > scores.on_time_share
          ) END AS on_time_rank
FROM scores
