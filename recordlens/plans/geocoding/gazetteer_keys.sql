-- The gazetteer's entries with their address keys, and whether their coordinates can be used.
SELECT upper(regexp_replace(trim(address, ' '), ' +', ' ', 'g')) AS address_key, lon, lat,
       coalesce(abs(lon) <= 180 AND abs(lat) <= 90, false) AS usable
FROM gazetteer
