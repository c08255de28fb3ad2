-- Entries that come both from the ads and from the directory.
SELECT upper(regexp_replace(name, ' +', ' ', 'g')) AS name_key,
       upper(regexp_replace(street_address, ' +', ' ', 'g')) AS address_key, year,
       count(*) FILTER (is_ad) AS from_ads, count(*) FILTER (NOT is_ad) AS from_listings
FROM sourced_listings
WHERE name IS NOT NULL AND year IS NOT NULL
GROUP BY ALL
HAVING from_ads > 0 AND from_listings > 0
