WITH dated AS (
    SELECT customer_id, customer_type, order_date,
           date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM customer_orders JOIN customers USING (customer_id)
),
activity AS (
    SELECT customer_type, cohort_month,
           date_diff('month', cohort_month, order_date)::INT AS months_since,
           count(DISTINCT customer_id) AS active_customers
    FROM dated
    GROUP BY 1, 2, 3
)
SELECT *, first(active_customers) OVER (PARTITION BY customer_type, cohort_month ORDER BY months_since)
              AS cohort_size,
       active_customers / cohort_size AS retention
FROM activity
