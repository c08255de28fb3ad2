-- Each title's count and share per town key and decade.
WITH counts AS (
    SELECT town_key, (floor(year / 10) * 10)::INT AS decade, job_title, count(*) AS n
    FROM state_titles
    WHERE year IS NOT NULL
    GROUP BY ALL
)
SELECT *, n / sum(n) OVER (PARTITION BY town_key, decade) AS share,
       row_number() OVER (PARTITION BY town_key, decade ORDER BY n DESC, job_title) = 1 AS is_top
FROM counts
