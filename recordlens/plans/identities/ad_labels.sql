-- Each ad once for every different non-empty label that it has after the fixes.
SELECT DISTINCT row_id, label AS name_id
FROM (SELECT row_id, unnest(string_split(name_id, '; ')) AS label FROM apply_name_fixes)
WHERE label <> ''
