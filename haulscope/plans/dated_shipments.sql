-- Shipments with their arrival date: a text counts if printing its date gives the text back.
dated_shipments AS (
    SELECT *, CASE WHEN try_cast(actual_delivery AS DATE)::VARCHAR = actual_delivery
                    AND length(actual_delivery) = 10
                   THEN try_cast(actual_delivery AS DATE) END AS arrival
    FROM shipments
)
