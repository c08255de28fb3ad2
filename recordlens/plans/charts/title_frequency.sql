-- The claims of each title.
SELECT job_title, count(*) AS n, row_number() OVER (ORDER BY job_title NULLS LAST) AS position
FROM job_titles
GROUP BY job_title
