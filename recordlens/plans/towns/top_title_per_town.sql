-- Each town's most common title.
WITH ranked AS (
    SELECT town_key, job_title, count(*) AS n,
           row_number() OVER (PARTITION BY town_key ORDER BY count(*) DESC, job_title) AS place
    FROM state_titles
    GROUP BY town_key, job_title
)
SELECT town AS city, job_title, n
FROM towns
LEFT JOIN ranked ON town_key = town AND place = 1
