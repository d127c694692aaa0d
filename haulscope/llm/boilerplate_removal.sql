WITH split AS (
    SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents WHERE text <> ''
), placed AS (
    SELECT doc_id, source, unnest(parts) AS line, unnest(range(len(parts))) AS place FROM split
), lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
    FROM placed
), spread AS (
    SELECT content, content <> '' AND count(*) >= 5 AS is_boilerplate
    FROM (SELECT DISTINCT content, source FROM lines)
    GROUP BY content
)
SELECT doc_id,
       count(line) AS n_lines,
       count(*) FILTER (is_boilerplate) AS n_removed,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_boilerplate), ''))
           AS kept_sha256
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN spread USING (content)
GROUP BY doc_id
