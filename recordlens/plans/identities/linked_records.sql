-- Every person with each mention of their label in an ad.
WITH mentions AS (
    SELECT a.*, unnest(string_split(f.name_id, '; ')) AS label
    FROM clean_ads a
    JOIN apply_name_fixes f USING (row_id)
)
SELECT p.row_id AS row_id_x, p.name AS name_x, birth_date, birth_city, birth_state, father, mother,
       p.address AS address_x, p.city AS city_x, p.state AS state_x, spouse, marriage_date, ad_date,
       death_date, death_place, relatives, notes, confidence, ad_link, p.ad_id AS ad_id_x,
       p.name_id, a.row_id AS row_id_y, a.name AS name_y, job_title, a.address AS address_y,
       a.city AS city_y, a.state AS state_y, location_type, additional_details, source_type,
       ad_type, source_name, year, source_location, a.ad_id AS ad_id_y
FROM people_with_ad_dates p
LEFT JOIN mentions a ON a.label = p.name_id
