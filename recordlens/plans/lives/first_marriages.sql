-- Each dated first marriage with the ages of all persons of that name.
WITH firsts AS (
    SELECT name, string_split(spouse, '; ')[1] AS spouse,
           string_split(marriage_date, '; ')[1] AS marriage_date
    FROM clean_people
    WHERE name <> 'Ozias Plimvane'
)
SELECT DISTINCT name, spouse, marriage_date, birth_date, ad_date, birth_date_format, ad_date_format,
       age_ad, parsed AS marriage_date_format, since_birth.fractional_years AS age_marriage,
       since_ad.fractional_years AS diff_ad_marriage
FROM firsts
JOIN ages_at_ad USING (name)
LEFT JOIN readable_dates ON date_text = marriage_date
LEFT JOIN periods since_birth
    ON since_birth.start_text = birth_date AND since_birth.end_text = marriage_date
LEFT JOIN periods since_ad ON since_ad.start_text = ad_date AND since_ad.end_text = marriage_date
WHERE marriage_date <> '' AND NOT contains(spouse, '2nd')
