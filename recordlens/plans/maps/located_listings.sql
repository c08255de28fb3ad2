-- The street-level points before any noise.
SELECT l.*, lon, lat,
       format('<b> {} </b> <br> {} <br> {} <br> {} <br> {}', name, ifnull(year::VARCHAR, 'NA'),
              ifnull(job_title, 'NA'), street_address, ifnull(source_name, 'NA')) AS popup
FROM town_listings l
LEFT JOIN known_positions ON address_key = upper(regexp_replace(street_address, ' +', ' ', 'g'))
WHERE name NOT IN ('Orrilla Thrupwick', 'Zelinda Quarvell', 'Huldah Brixmere')
