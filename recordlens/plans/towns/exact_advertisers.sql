-- The exact numbers of ads and of distinct labels per town key and for the state.
WITH labels AS (
    SELECT row_id, town_key, unnest(string_split(name_id, '; ')) AS label FROM state_ads
)
SELECT CASE WHEN town_key IS NULL THEN 'state' ELSE 'town' END AS scope,
       coalesce(town_key, 'MA') AS place,
       count(DISTINCT row_id) AS ads, count(DISTINCT label) AS advertisers
FROM labels
GROUP BY ROLLUP (town_key)
HAVING count(*) > 0
