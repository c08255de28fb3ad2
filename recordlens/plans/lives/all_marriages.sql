-- Spouses and marriage dates paired by position, with the age at each marriage.
WITH numbered AS (
    SELECT row_id, birth_date,
           string_split(spouse, '; ') AS spouses, string_split(marriage_date, '; ') AS dates,
           unnest(generate_series(1, greatest(len(spouses), len(dates)))) AS place
    FROM clean_people
)
SELECT row_id, place::INT AS marriage_no, spouses[place] AS spouse, dates[place] AS marriage_date,
       parsed AS married_on, fractional_years AS age
FROM numbered
LEFT JOIN readable_dates ON date_text = dates[place]
LEFT JOIN periods ON start_text = birth_date AND end_text = dates[place]
