-- The groups of documents whose sets of four-word shingles have a similarity of 0.85 or more.
WITH RECURSIVE worded AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 3], ' ')
                   FOR i IN generate_series(1, greatest(len(words) - 3, 1))]) AS shingle
    FROM worded
    WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS size FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY ALL
),
shared AS (
    SELECT a.doc_id, b.doc_id AS partner, count(*) AS common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
),
links AS (
    SELECT shared.doc_id, partner
    FROM shared JOIN sizes a ON a.doc_id = shared.doc_id JOIN sizes b ON b.doc_id = partner
    WHERE 100 * common >= 85 * (a.size + b.size - common)
),
reached AS (
    SELECT doc_id, doc_id AS other FROM sizes
    UNION
    SELECT reached.doc_id, partner FROM reached JOIN links ON links.doc_id = other
)
SELECT doc_id, size AS n_shingles, min(other) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, size
