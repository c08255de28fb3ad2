-- Each distinct directory entry as a labelled point.
SELECT DISTINCT name, job_title, street_address, year, lon, lat,
       format('<b> {} </b> <br> {} <br> {} <br> {} <br> {}', name, ifnull(year::VARCHAR, 'NA'),
              ifnull(job_title, 'NA'), street_address, source_name) AS popup
FROM sourced_listings
LEFT JOIN known_positions ON address_key = upper(regexp_replace(street_address, ' +', ' ', 'g'))
WHERE NOT is_ad AND name NOT IN ('Orrilla Thrupwick', 'Zelinda Quarvell', 'Huldah Brixmere')
