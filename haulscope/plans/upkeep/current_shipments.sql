-- The newest version of every shipment.
current_shipments AS (
    SELECT * EXCLUDE (correction_id, changed_at)
    FROM (FROM shipments UNION ALL BY NAME FROM shipment_corrections)
    QUALIFY row_number() OVER (
        PARTITION BY shipment_id ORDER BY changed_at DESC NULLS LAST, correction_id DESC) = 1
)
