-- Moran's I of each title's share of a town's titles, over the pairs of neighbouring towns.
WITH counted AS (
    SELECT town, job_title, count(*) AS n FROM state_titles JOIN towns ON town = town_key GROUP BY ALL
),
shares AS (
    SELECT town, job_title, coalesce(n, 0) / sum(n) OVER (PARTITION BY town) AS share
    FROM (SELECT DISTINCT town FROM counted)
    CROSS JOIN (SELECT DISTINCT job_title FROM counted)
    LEFT JOIN counted USING (town, job_title)
),
centred AS (
    SELECT *, share - avg(share) OVER (PARTITION BY job_title) AS d FROM shares
),
paired AS (
    SELECT a.job_title, avg(a.d * b.d) AS together
    FROM town_neighbours
    JOIN centred a ON a.town = town_a
    JOIN centred b ON b.town = town_b AND b.job_title = a.job_title
    GROUP BY ALL
),
measured AS (
    SELECT job_title, count(*) FILTER (share > 0) AS towns, avg(share) AS mean_share,
           CASE WHEN min(share) < max(share) THEN max(together) / avg(d * d) END AS i
    FROM centred LEFT JOIN paired USING (job_title)
    GROUP BY job_title
)
SELECT job_title, towns, mean_share, CASE WHEN abs(i) < 1e-9 THEN 0 ELSE i END AS morans_i
FROM measured
