SELECT product_category, attribute, count(*) AS products, geomean(amount::DOUBLE) AS typical,
       exp(stddev_pop(ln(amount))) AS spread, min(amount) AS lowest, max(amount) AS highest
FROM (SELECT product_category, unnest(['weight_kg', 'unit_cost']) AS attribute,
             unnest([weight_kg, unit_cost]) AS amount
      FROM products)
WHERE amount > 0
GROUP BY 1, 2
