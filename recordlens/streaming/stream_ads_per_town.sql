-- Each town's ads and their span of years once all have arrived.
SELECT town AS city, nullif(count(town_key), 0) AS number,
       min(year) AS first_year, max(year) AS last_year
FROM towns
LEFT JOIN state_ads ON town_key = town
GROUP BY town
