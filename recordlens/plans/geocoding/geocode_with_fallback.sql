-- The position of each ad's address, or else of its street, or else of its town.
WITH attempts AS (
    SELECT row_id,
           CASE WHEN city = 'Fennelburgh' THEN 'Fennelburg' ELSE city END || ', ' || state AS place,
           unnest([1, 2, 3]) AS attempt,
           unnest([address || ', ' || place,
                   nullif(regexp_replace(address, '^[0-9]+ ', ''), address) || ', ' || place,
                   place]) AS asked
    FROM clean_ads
),
found AS (
    SELECT row_id, attempt, lon, lat
    FROM attempts
    JOIN known_positions ON address_key = upper(regexp_replace(trim(asked, ' '), ' +', ' ', 'g'))
    QUALIFY attempt = min(attempt) OVER (PARTITION BY row_id)
)
SELECT row_id, coalesce(['address', 'street', 'town'][attempt], 'none') AS level, lon, lat
FROM ads
LEFT JOIN found USING (row_id)
