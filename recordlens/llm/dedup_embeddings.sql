-- The groups of vectors of one label that have a cosine of 0.93 or more.
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
      AND list_bool_or([x <> 0 FOR x IN embedding])
),
links AS (
    SELECT a.vec_id, b.vec_id AS partner
    FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.93
),
reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT reached.vec_id, partner FROM reached JOIN links ON links.vec_id = other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other) AS component_id, min(other) = vec_id AS kept
FROM reached
GROUP BY vec_id
