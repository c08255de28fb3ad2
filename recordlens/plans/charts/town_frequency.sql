-- The state's ads per town as typed.
SELECT city, count(*) AS n, row_number() OVER (ORDER BY city) AS position
FROM state_ads
GROUP BY city
