-- Pairs of titles that share an ad.
WITH claims AS (SELECT DISTINCT row_id, job_title FROM job_titles WHERE job_title IS NOT NULL),
counted AS (SELECT *, count(*) OVER (PARTITION BY job_title) AS total FROM claims)
SELECT a.job_title AS title_a, b.job_title AS title_b, count(*) AS together,
       a.total AS ads_a, b.total AS ads_b, count(*) / (a.total + b.total - count(*)) AS overlap
FROM counted a
JOIN counted b ON a.row_id = b.row_id AND a.job_title < b.job_title
GROUP BY a.job_title, b.job_title, a.total, b.total
