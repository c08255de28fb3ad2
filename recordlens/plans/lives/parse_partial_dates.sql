-- Each birth, ad and death date as it reads.
SELECT row_id, field, date_text, parsed, precision
FROM (SELECT row_id, birth_date, ad_date, death_date FROM clean_people)
     UNPIVOT (date_text FOR field IN (birth_date, ad_date, death_date))
LEFT JOIN readable_dates USING (date_text)
