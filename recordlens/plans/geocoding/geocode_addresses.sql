-- The position of each ad's address.
SELECT row_id, location, lon, lat
FROM (SELECT row_id, concat_ws(', ', address, city, state) AS location FROM clean_ads)
LEFT JOIN known_positions ON address_key = upper(regexp_replace(location, ' +', ' ', 'g'))
