-- One row per title claimed in an ad of the state that names a town.
SELECT a.town_key, a.year, t.job_title
FROM state_ads a
JOIN job_titles t USING (row_id)
WHERE t.job_title IS NOT NULL
