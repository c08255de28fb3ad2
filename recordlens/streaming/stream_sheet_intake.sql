-- The outcome of each sheet's lines once all have arrived.
SELECT file_name, count(*) FILTER (status = 'ok') AS accepted,
       count(*) FILTER (status = 'bad_fields') AS bad_fields,
       count(*) FILTER (status = 'bad_year') AS bad_year,
       min(year) AS first_year, max(year) AS last_year
FROM load_ad_sheets
GROUP BY ALL
