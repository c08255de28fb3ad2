-- Each document without the long lines that three documents share, unless it is the last of them.
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS own_lines FROM documents
),
numbered AS (
    SELECT doc_id, generate_subscripts(own_lines, 1) AS place, unnest(own_lines) AS line FROM split
),
keyed AS (
    SELECT *,
           translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM numbered
),
judged AS (
    SELECT *,
           length(line_key) >= 20
               AND count(DISTINCT doc_id) OVER (PARTITION BY line_key) >= 3
               AND doc_id < max(doc_id) OVER (PARTITION BY line_key) AS is_dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_dropped), ''))
           AS kept_sha256
FROM judged
GROUP BY doc_id
