-- The earliest year of birth and of first marriage, and the latest year of death, of each label.
SELECT name_id, min(year(birth.parsed))::INT AS born, min(year(wedding.parsed))::INT AS married,
       max(year(death.parsed))::INT AS died
FROM clean_people
LEFT JOIN readable_dates birth ON birth.date_text = birth_date
LEFT JOIN readable_dates wedding ON wedding.date_text = split_part(marriage_date, '; ', 1)
LEFT JOIN readable_dates death ON death.date_text = death_date
WHERE name_id IS NOT NULL
GROUP BY ALL
