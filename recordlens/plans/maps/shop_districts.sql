WITH RECURSIVE shops AS (
    SELECT address_key, lon, lat, count(*) AS entries
    FROM town_listings
    JOIN known_positions ON address_key = upper(trim(regexp_replace(street_address, ' +', ' ', 'g'), ' '))
    GROUP BY ALL
), near AS (
    SELECT a.address_key, b.address_key AS other, count(*) OVER (PARTITION BY a.address_key) >= 5 AS is_core
    FROM shops a JOIN shops b ON b.lat BETWEEN a.lat - 0.001 AND a.lat + 0.001
    WHERE 2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) <= 50
), reached(address_key, district) USING KEY (address_key) AS (
    SELECT DISTINCT address_key, address_key FROM near WHERE is_core
    UNION ALL
    SELECT near.other, min(reached.district)
    FROM reached JOIN near ON near.address_key = reached.address_key AND is_core
    LEFT JOIN recurring.reached known ON known.address_key = near.other
    WHERE known.district IS NULL OR reached.district < known.district
    GROUP BY near.other
)
SELECT address_key, lon, lat, entries,
       CASE WHEN is_core THEN 'core' WHEN district IS NULL THEN 'alone' ELSE 'edge' END AS role, district,
       CASE WHEN district IS NOT NULL THEN sum(entries) OVER (PARTITION BY district) END::BIGINT
           AS district_entries
FROM shops
JOIN (SELECT DISTINCT address_key, is_core FROM near) USING (address_key)
LEFT JOIN reached USING (address_key)
