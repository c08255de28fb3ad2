-- Each ad's label before and after the latest fix for its name.
WITH latest AS (
    SELECT * FROM clean_name_fixes
    WHERE name IS NOT NULL AND name_id IS NOT NULL
    QUALIFY fix_id = max(fix_id) OVER (PARTITION BY name)
)
SELECT a.row_id, a.name, a.name_id AS old_name_id, coalesce(f.name_id, a.name_id) AS name_id,
       f.fix_id
FROM clean_ads a
LEFT JOIN latest f ON f.name = a.name
