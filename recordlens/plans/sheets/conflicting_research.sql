-- The facts for which the rows that share a label hold different values.
SELECT name_id, field, count(DISTINCT cell) AS versions,
       min(cell) AS first_version, max(cell) AS last_version
FROM (SELECT * EXCLUDE (row_id, relatives, notes) FROM clean_people WHERE name_id IS NOT NULL)
     UNPIVOT (cell FOR field IN (COLUMNS(* EXCLUDE (name_id))))
GROUP BY ALL
HAVING versions > 1
