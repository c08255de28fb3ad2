-- The first of each set of equal ads, with the size of the set.
SELECT min(row_id) AS row_id, count(*) AS copies,
       name, job_title, address, city, state, location_type, additional_details, source_type,
       ad_type, source_name, year, source_location, ad_id, name_id
FROM clean_ads
GROUP BY ALL
