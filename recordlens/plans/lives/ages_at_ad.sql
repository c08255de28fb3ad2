-- The age at first ad for each distinct name, birth date and ad date.
SELECT DISTINCT name, birth_date, ad_date, birth.parsed AS birth_date_format,
       ad.parsed AS ad_date_format, fractional_years AS age_ad
FROM people_with_ad_dates
LEFT JOIN readable_dates birth ON birth.date_text = birth_date
LEFT JOIN readable_dates ad ON ad.date_text = ad_date
LEFT JOIN periods ON start_text = birth_date AND end_text = ad_date
