-- The towns that chains of neighbours with the same leading title connect.
WITH RECURSIVE ties AS (
    SELECT unnest([town_a, town_b]) AS city, unnest([town_b, town_a]) AS neighbour
    FROM town_neighbours
    JOIN top_title_per_town a ON a.city = town_a
    JOIN top_title_per_town b ON b.city = town_b
    WHERE a.job_title = b.job_title
),
reached (city, origin) AS (
    SELECT city, city FROM top_title_per_town WHERE job_title IS NOT NULL
    UNION
    SELECT neighbour, origin FROM reached JOIN ties USING (city) WHERE origin < neighbour
)
SELECT city, job_title, region, count(*) OVER (PARTITION BY region) AS region_towns
FROM (SELECT city, min(origin) AS region FROM reached GROUP BY ALL)
JOIN top_title_per_town USING (city)
