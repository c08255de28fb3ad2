-- The one position of each address key that has any.
SELECT address_key, lon, lat
FROM gazetteer_keys
WHERE usable AND address_key <> ''
QUALIFY row_number() OVER (PARTITION BY address_key ORDER BY lon, lat) = 1
