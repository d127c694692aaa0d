WITH normalised AS (
    SELECT doc_id,
           length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER longest_first AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = first_value(doc_id) OVER longest_first AS kept,
       sha256(content) AS text_sha256
FROM normalised
WINDOW longest_first AS (PARTITION BY content ORDER BY n_chars DESC, doc_id)
