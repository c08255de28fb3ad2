-- Known positions that do not lie in the town of the state that their address names.
SELECT address_key, lon, lat, trim(split_part(address_key, ',', -2), ' ') AS named_town,
       town AS found_town
FROM known_positions
JOIN points_in_towns USING (address_key)
WHERE trim(split_part(address_key, ',', -1), ' ') = 'MA'
  AND named_town IN (SELECT town FROM towns)
  AND named_town IS DISTINCT FROM found_town
