-- Each label with its numbers of persons and ads.
WITH p AS (SELECT name_id, count(*) AS n FROM clean_people WHERE name_id IS NOT NULL GROUP BY ALL),
a AS (SELECT name_id, count(*) AS n FROM ad_labels GROUP BY ALL)
SELECT name_id, coalesce(p.n, 0) AS persons, coalesce(a.n, 0) AS ads,
       CASE WHEN a.n IS NULL THEN 'person_only'
            WHEN p.n IS NULL THEN 'ad_only'
            ELSE 'linked' END AS status
FROM p
FULL JOIN a USING (name_id)
