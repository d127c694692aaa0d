-- Mean stocks are brought to a common denominator, so all arithmetic is on whole numbers.
WITH counts AS (
    SELECT product_id, sum(quantity_on_hand) AS units, count(*)::HUGEINT AS n
    FROM inventory WHERE quantity_on_hand IS NOT NULL GROUP BY 1
),
common AS (SELECT list_reduce(list(DISTINCT n), lambda a, b: lcm(a, b)) AS parts FROM counts),
sent AS (SELECT product_id, sum(quantity) AS shipped FROM shipment_items GROUP BY 1),
categories AS (
    SELECT product_category, count(*) AS product_count, (FROM common) AS parts,
           sum(units * ((FROM common) // n)) AS stock, nullif(count(units), 0) AS stocked,
           sum(shipped) AS moved, nullif(count(shipped), 0) AS movers
    FROM products LEFT JOIN counts USING (product_id) LEFT JOIN sent USING (product_id)
    GROUP BY 1
)
SELECT product_category, product_count,
       (20 * stock + sign(stock) * stocked * parts) // (2 * stocked * parts) / 10 AS avg_inventory,
       (20 * moved + sign(moved) * movers) // (2 * movers) / 10 AS avg_shipped,
       (200 * moved * parts + sign(moved) * abs(stock)) // nullif(2 * stock, 0) / 100 AS turnover_ratio
FROM categories
ORDER BY 5 DESC NULLS LAST, 1
