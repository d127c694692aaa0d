WITH RECURSIVE mailboxes AS (
    SELECT customer_id,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS mailbox
    FROM customers WHERE contains(email, '@')
),
matches(customer_id, other) AS (
    SELECT a.customer_id, b.customer_id FROM mailboxes a JOIN mailboxes b USING (mailbox)
    UNION
    SELECT a.customer_id, b.customer_id
    FROM customers a JOIN customers b USING (customer_name, country, city)
),
reach(customer_id, start) AS (
    SELECT customer_id, customer_id FROM customers
    UNION
    SELECT other, start FROM reach JOIN matches USING (customer_id) WHERE start < other
),
members AS (
    SELECT customer_id, min(start) AS cluster_id,
           (SELECT count(*) FROM customer_orders o WHERE o.customer_id = reach.customer_id) AS placed
    FROM reach
    GROUP BY 1
)
SELECT customer_id, cluster_id, count(*) OVER same AS cluster_size,
       (sum(placed) OVER same)::BIGINT AS cluster_orders
FROM members
WINDOW same AS (PARTITION BY cluster_id)
QUALIFY cluster_size > 1
