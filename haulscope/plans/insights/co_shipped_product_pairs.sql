WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (SELECT DISTINCT shipment_id, product_id
          FROM shipment_items SEMI JOIN products USING (product_id) WHERE quantity > 0)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_count,
       a.baskets AS count_a, b.baskets AS count_b,
       count(*) * (SELECT count(DISTINCT shipment_id) FROM members) / (a.baskets * b.baskets) AS lift
FROM members a JOIN members b ON a.shipment_id = b.shipment_id AND a.product_id < b.product_id
GROUP BY 1, 2, 4, 5
HAVING count(*) >= 5
