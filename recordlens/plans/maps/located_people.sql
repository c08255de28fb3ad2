-- The biography points before any noise.
WITH pictured AS (
    SELECT row_id, name, birth_date, father, mother,
           concat_ws(', ', address, city, state) AS street_address, spouse, marriage_date, ad_date,
           death_date, l.ad_link AS ad_image, ad_id
    FROM people_with_ad_dates
    JOIN clean_ad_links l USING (ad_id)
    WHERE state IS NOT NULL AND l.ad_link IS NOT NULL
)
SELECT pictured.*,
       '<b> ' || ifnull(name, 'NA') || ' </b> <br> Birth Date:  ' || ifnull(birth_date, 'NA')
           || ' <br> Parents:  ' || ifnull(father, 'NA') || '  and  ' || ifnull(mother, 'NA')
           || ' <br> Spouse:  ' || ifnull(spouse, 'NA')
           || ' <br> Marriage Date:  ' || ifnull(marriage_date, 'NA')
           || ' <br> Address:  ' || street_address
           || ' <br> Death Date:  ' || ifnull(death_date, 'NA')
           || ' <br><img src= ' || ad_image || '  width = ''200''>' AS genealogy_popup,
       lon, lat
FROM pictured
LEFT JOIN known_positions ON address_key = upper(regexp_replace(street_address, ' +', ' ', 'g'))
