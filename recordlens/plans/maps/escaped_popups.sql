-- A label per ad whose values are escaped for HTML.
WITH escaped AS (
    SELECT row_id,
           [ifnull(v, 'unknown').replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')
                .replace('"', '&quot;').replace('''', '&#39;')
            FOR v IN [name, year::VARCHAR, job_title,
                      nullif(concat_ws(', ', address, city, state), ''), source_name]] AS parts
    FROM clean_ads
)
SELECT row_id, '<b> ' || parts[1] || ' </b> <br> ' || array_to_string(parts[2:], ' <br> ') AS popup
FROM escaped
