-- Ads, years, places and moves per label.
WITH placed AS (
    SELECT l.name_id, row_id, year,
           CASE WHEN city IS NOT NULL AND state IS NOT NULL THEN [town_key, state] END AS place
    FROM ad_labels l
    JOIN keyed_ads USING (row_id)
),
steps AS (
    SELECT name_id, place <> lag(place) OVER (PARTITION BY name_id ORDER BY year, row_id) AS moved
    FROM placed
    WHERE year IS NOT NULL AND place IS NOT NULL
)
SELECT name_id, count(*) AS ads, min(year) AS first_year, max(year) AS last_year,
       count(DISTINCT place) AS places,
       (SELECT count(*) FROM steps s WHERE s.name_id = placed.name_id AND moved) AS moves
FROM placed
GROUP BY name_id
