-- The addressed ads of the directory's town and the directory, marked by where they come from.
WITH gathered AS (
    SELECT true AS is_ad, name, job_title, address, city, state, year, source_name
    FROM clean_ads
    WHERE city = 'Quillbury' AND address IS NOT NULL
    UNION ALL
    SELECT false, name, job_title, street_address, city, state, year, 'Quillbury City Directory'
    FROM clean_listings
)
SELECT is_ad, name, job_title,
       concat_ws(', ', ifnull(address, 'NA'), ifnull(city, 'NA'), ifnull(state, 'NA'))
           AS street_address,
       year, source_name
FROM gathered
