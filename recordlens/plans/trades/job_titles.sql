-- One row per ad and piece of its list of titles, in canonical spelling.
WITH listed AS (
    SELECT *, coalesce(string_split(job_title, '; '), [NULL]) AS titles FROM clean_ads
),
split AS (
    SELECT *, unnest(titles) AS piece, generate_subscripts(titles, 1)::INT AS position FROM listed
)
SELECT row_id, position, name,
       CASE WHEN piece = 'Mantua-Maker' THEN 'Mantuamaker'
            WHEN piece IN ('apprentices', 'dressmaker', 'mantuamaker', 'milliner', 'tailoress')
                THEN upper(piece[1]) || piece[2:]
            ELSE piece END AS job_title,
       address, city, state, location_type, additional_details, source_type, ad_type, source_name,
       year, source_location, ad_id, name_id
FROM split
