-- Each edition of the directory, with its names classed by the editions before.
WITH entries AS (
    SELECT year, upper(regexp_replace(COLUMNS('^(name|street_address|city|state)$'), ' +', ' ', 'g'))
    FROM clean_listings
    WHERE name IS NOT NULL AND year IS NOT NULL
),
present AS (
    SELECT year, name, min(year) OVER (PARTITION BY name) AS first_year,
           list([street_address, city, state])
               FILTER (street_address || city || state IS NOT NULL) AS addresses
    FROM entries
    GROUP BY year, name
),
editions AS (
    SELECT year, lag(year) OVER (ORDER BY year) AS predecessor,
           lag(count(*), 1, 0) OVER (ORDER BY year) AS names_before
    FROM present
    GROUP BY year
),
classed AS (
    SELECT e.year, names_before,
           CASE WHEN a.first_year = a.year THEN 'entered'
                WHEN b.name IS NULL THEN 'returned'
                WHEN NOT list_has_any(a.addresses, b.addresses) THEN 'moved'
                ELSE 'stayed' END AS class
    FROM editions e
    JOIN present a ON a.year = e.year
    LEFT JOIN present b ON b.year = predecessor AND b.name = a.name
)
SELECT year, count(*) AS names, count(*) FILTER (class = 'entered') AS entered,
       count(*) FILTER (class = 'returned') AS returned, count(*) FILTER (class = 'moved') AS moved,
       count(*) FILTER (class = 'stayed') AS stayed, names_before - moved - stayed AS gone
FROM classed
GROUP BY year, names_before
