-- The calendar period from birth to death.
SELECT row_id, start_date AS born, end_date AS died, whole_months // 12 AS years,
       whole_months % 12 AS months, odd_days AS days, fractional_years AS lifespan
FROM clean_people
JOIN periods ON start_text = birth_date AND end_text = death_date
