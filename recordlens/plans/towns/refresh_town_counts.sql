-- The ads per town before and after the new sheets.
WITH new_ads AS (
    SELECT CASE WHEN city = 'Fennelburgh' THEN 'FENNELBURG' ELSE upper(city) END AS town_key
    FROM load_ad_sheets
    WHERE status = 'ok' AND state = 'MA'
)
SELECT city, old.number AS old_number, count(town_key) AS added,
       nullif(coalesce(old.number, 0) + count(town_key), 0) AS number
FROM ads_per_town old
LEFT JOIN new_ads ON town_key = city
GROUP BY city, old.number
