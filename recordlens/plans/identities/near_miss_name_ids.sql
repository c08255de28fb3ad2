-- Unlinked labels one edit apart: they agree before and after a gap of at most one code point.
WITH places AS (
    SELECT *, unnest(range(length(name_id) + 1)) AS i FROM link_coverage WHERE status <> 'linked'
),
gapped AS (
    SELECT *, left(name_id, i) AS head, unnest([name_id[i + 1:], name_id[i + 2:]]) AS tail
    FROM places
)
SELECT DISTINCT p.name_id AS person_name_id, a.name_id AS ad_name_id, p.persons, a.ads
FROM gapped p
JOIN gapped a USING (head, tail)
WHERE p.status = 'person_only' AND a.status = 'ad_only'
