-- Town keys without a town, and the towns that agree with them around a gap of one code point.
WITH spellings AS (
    SELECT town_key AS spelling, count(*) AS number, false AS known
    FROM state_ads
    WHERE town_key NOT IN (SELECT town FROM towns)
    GROUP BY town_key
    UNION ALL
    SELECT city, coalesce(number, 0), true FROM ads_per_town
),
gapped AS (
    SELECT *, left(spelling, i) AS head, unnest([spelling[i + 1:], spelling[i + 2:]]) AS tail
    FROM (SELECT *, unnest(range(length(spelling) + 1)) AS i FROM spellings)
),
near AS (
    SELECT DISTINCT typed.spelling, town.spelling AS town, town.number AS town_ads
    FROM gapped typed
    JOIN gapped town USING (head, tail)
    WHERE town.known AND NOT typed.known
)
SELECT spelling AS town_key, number AS ads, count(town) AS candidates,
       first(town ORDER BY town_ads DESC, town) AS suggestion
FROM spellings
LEFT JOIN near USING (spelling)
WHERE NOT known
GROUP BY ALL
