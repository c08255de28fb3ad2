-- The box that each point map opens on.
WITH boxes (layer, markers, w, s, e, n) AS (
    SELECT 'listing_points', count(lon), min(lon), min(lat), max(lon), max(lat)
    FROM located_listings
    UNION ALL
    SELECT 'ad_points', count(lon), min(lon), min(lat), max(lon), max(lat) FROM located_ads
    UNION ALL
    SELECT 'person_points', count(lon), min(lon), min(lat), max(lon), max(lat) FROM located_people
)
SELECT layer, markers, w - if(w = e, 0.006, 0) AS west, s - if(s = n, 0.006, 0) AS south,
       e + if(w = e, 0.006, 0) AS east, n + if(s = n, 0.006, 0) AS north
FROM boxes
