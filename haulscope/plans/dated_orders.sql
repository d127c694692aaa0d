-- Orders with their requested date: a text counts if printing its date gives the text back.
dated_orders AS (
    SELECT *, CASE WHEN try_cast(requested_delivery_date AS DATE)::VARCHAR = requested_delivery_date
                    AND length(requested_delivery_date) = 10
                   THEN try_cast(requested_delivery_date AS DATE) END AS requested
    FROM customer_orders
)
