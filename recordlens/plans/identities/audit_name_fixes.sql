WITH fixes AS (
    SELECT *, fix_id = max(fix_id) FILTER (name_id IS NOT NULL) OVER (PARTITION BY name) AS wins
    FROM clean_name_fixes
), effects AS (
    SELECT f.fix_id, f.name, f.name_id, f.wins, count(a.row_id) AS ads,
           count(a.row_id) FILTER (a.name_id IS DISTINCT FROM f.name_id) AS changed
    FROM fixes f LEFT JOIN clean_ads a ON a.name = f.name AND f.wins
    GROUP BY ALL
)
SELECT fix_id, name, name_id,
       CASE WHEN name IS NULL OR name_id IS NULL THEN 'incomplete' WHEN NOT wins THEN 'overruled'
            WHEN ads = 0 THEN 'unmatched' WHEN changed = 0 THEN 'needless' ELSE 'applied' END AS status,
       ads, changed
FROM effects
