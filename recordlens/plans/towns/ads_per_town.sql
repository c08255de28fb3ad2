-- Each town's number of ads, and the number of points in its shape.
SELECT town AS city, number, len(flatten(flatten(geometry)))::INT AS points
FROM towns
LEFT JOIN (SELECT town_key, count(*) AS number FROM state_ads GROUP BY ALL) ON town_key = town
