-- The address keys that the point maps look up in vain.
WITH misses (layer, asked) AS (
    SELECT 'listing', street_address FROM located_listings WHERE lon IS NULL
    UNION ALL SELECT 'ad', city_state FROM located_ads WHERE lon IS NULL
    UNION ALL SELECT 'person', street_address FROM located_people WHERE lon IS NULL
),
waiting AS (
    SELECT upper(regexp_replace(asked, ' +', ' ', 'g')) AS address_key,
           count(*) FILTER (layer = 'listing') AS listing_rows,
           count(*) FILTER (layer = 'ad') AS ad_rows,
           count(*) FILTER (layer = 'person') AS person_rows
    FROM misses
    GROUP BY ALL
)
SELECT *, EXISTS (FROM gazetteer_keys g WHERE g.address_key = waiting.address_key) AS tried
FROM waiting
