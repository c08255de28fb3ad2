-- The ages at first ad of the persons whose ads show each title.
WITH titled AS (
    SELECT DISTINCT l.row_id_x, t.job_title, a.age_ad
    FROM linked_records l
    JOIN job_titles t ON t.row_id = l.row_id_y
    JOIN ages_at_ad a ON (a.name IS NOT DISTINCT FROM l.name_x)
                     AND a.birth_date = l.birth_date AND a.ad_date = l.ad_date
    WHERE t.job_title IS NOT NULL AND a.age_ad IS NOT NULL
)
SELECT job_title, count(*) AS persons, median(age_ad) AS median_age, avg(age_ad) AS mean_age
FROM titled
GROUP BY ALL
