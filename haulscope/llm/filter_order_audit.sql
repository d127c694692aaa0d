-- Each document is taken through each order, step by step.
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
tested AS (
    SELECT part, coalesce(quality = 1, false) AS is_good, coalesce(toxic = 1, false) AS is_toxic,
           if(len(words) < 200, 'A', '')
           || if(2 * len(list_distinct(words)) < len(words), 'B', '')
           || if(100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body), 'C', '')
           || if(regexp_matches(body, '[#$%&*|]'), 'D', '')
           || if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '') AS failed
    FROM texts LEFT JOIN labels USING (doc_id)
),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
orders AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
),
walked AS (
    SELECT *, contains(failed, filter_order[step]) AS fails,
           translate(failed, left(filter_order, step - 1), '') != failed AS is_gone
    FROM tested, orders, range(1, 6) AS steps(step)
),
counted AS (
    SELECT part, filter_order, step::INT AS step,
           count(*) FILTER (NOT fails AND NOT is_gone) AS kept,
           count(*) FILTER (fails AND NOT is_gone) AS removed,
           count(*) FILTER (fails AND is_gone) AS redundant,
           count(*) FILTER (fails AND length(failed) = 1) AS unique_fails,
           count(*) FILTER (fails AND NOT is_gone AND is_good) AS good_lost,
           count(*) FILTER (fails AND NOT is_gone AND is_toxic) AS toxic_lost
    FROM walked
    GROUP BY ALL
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley
FROM counted
