WITH versions AS (
    SELECT NULL::BIGINT AS correction_id, NULL::TIMESTAMP AS changed_at, * FROM shipments
    UNION ALL
    SELECT * FROM shipment_corrections
    QUALIFY row_number() OVER (PARTITION BY shipment_id, changed_at ORDER BY correction_id DESC) = 1
)
SELECT shipment_id,
       row_number() OVER in_order AS version_no,
       correction_id,
       changed_at AS valid_from,
       lead(changed_at) OVER in_order AS valid_to,
       lead(changed_at) OVER in_order IS NULL AS is_current,
       * EXCLUDE (shipment_id, correction_id, changed_at)
FROM versions
WINDOW in_order AS (PARTITION BY shipment_id ORDER BY changed_at NULLS FIRST)
