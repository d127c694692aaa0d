WITH calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS plan_date
    FROM customer_orders
),
days AS (
    SELECT plan_date, count(order_id) AS actual_orders,
           CASE dayname(plan_date) WHEN 'Saturday' THEN 0.6 WHEN 'Sunday' THEN 0.4 ELSE 1 END
           * [0.8, 0.8, 0.8, 1, 1, 1, 1, 1, 1, 1.5, 1.75, 2][month(plan_date)]
           * pow(1.15, year(plan_date) - 2021) AS raw_weight
    FROM calendar LEFT JOIN customer_orders ON order_date = plan_date
    GROUP BY 1
)
SELECT plan_date, raw_weight / sum(raw_weight) OVER () AS weight,
       weight * sum(actual_orders) OVER () AS planned_orders, actual_orders
FROM days
