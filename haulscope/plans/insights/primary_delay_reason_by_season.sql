WITH reasons AS (
    SELECT shipment_id, shipment_date,
           CASE WHEN bool_or(delay_reason = 'weather') THEN 'weather'
                WHEN bool_or(delay_reason = 'capacity') THEN 'capacity'
                WHEN bool_or(delay_reason = 'customs') THEN 'customs'
                WHEN bool_or(delay_reason = 'address_issue') THEN 'address_issue'
                ELSE 'none' END AS primary_reason
    FROM shipments LEFT JOIN delivery_events USING (shipment_id)
    GROUP BY 1, 2
)
SELECT month(shipment_date)::INT AS month_of_year, primary_reason, count(*) AS shipment_count,
       count(*) / sum(count(*)) OVER (PARTITION BY month_of_year) AS share
FROM reasons
GROUP BY 1, 2
