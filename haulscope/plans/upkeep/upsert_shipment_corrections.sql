WITH
-- include: plans/upkeep/current_shipments.sql
SELECT now.*, CASE WHEN stored.shipment_id IS NULL THEN 'inserted'
                   WHEN now IS DISTINCT FROM stored THEN 'updated'
                   ELSE 'unchanged' END AS outcome
FROM current_shipments now LEFT JOIN shipments AS stored ON stored.shipment_id = now.shipment_id
