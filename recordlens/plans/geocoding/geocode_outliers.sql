-- Directory addresses that lie over 5 km from their town.
WITH addresses AS (
    SELECT street_address, city, state, count(*) AS entries FROM clean_listings GROUP BY ALL
)
SELECT addresses.*,
       2 * 6371 * asin(least(1, sqrt(
           sin(radians(a.lat - t.lat) / 2) ** 2
           + cos(radians(a.lat)) * cos(radians(t.lat)) * sin(radians(a.lon - t.lon) / 2) ** 2
       ))) AS distance_km
FROM addresses
JOIN known_positions a ON a.address_key
    = upper(regexp_replace(street_address || ', ' || city || ', ' || state, ' +', ' ', 'g'))
JOIN known_positions t ON t.address_key
    = upper(regexp_replace(city || ', ' || state, ' +', ' ', 'g'))
WHERE distance_km > 5
