-- The town-level points before any noise.
WITH mapped AS (
    SELECT * REPLACE (CASE WHEN city = 'Fennelburgh' THEN 'Fennelburg' ELSE city END AS city)
    FROM state_ads
    WHERE city <> 'Tarnhill'
)
SELECT row_id, name, city, state, location_type, job_title, source_name, year, ad_id,
       city || ', ' || state AS city_state, lon, lat,
       format('<b> {} </b> <br> {} <br> {} <br> {} <br> {}', ifnull(name, 'NA'),
              ifnull(year::VARCHAR, 'NA'), ifnull(job_title, 'NA'), city_state,
              ifnull(source_name, 'NA')) AS ma_popup
FROM mapped
LEFT JOIN known_positions
    ON address_key = upper(regexp_replace(city || ', ' || state, ' +', ' ', 'g'))
