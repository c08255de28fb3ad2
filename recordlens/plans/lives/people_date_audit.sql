-- Dates that are unreadable or outside the person's life.
WITH texts AS (
    SELECT row_id, birth_date, death_date,
           unnest(['birth_date', 'ad_date', 'death_date', 'marriage_date']) AS field,
           unnest([birth_date, ad_date, death_date, split_part(marriage_date, '; ', 1)])
               AS date_text
    FROM clean_people
)
SELECT row_id, field, t.date_text,
       CASE WHEN own.parsed IS NULL THEN 'unreadable'
            WHEN year(own.parsed) < year(birth.parsed) THEN 'before_birth'
            WHEN field IN ('ad_date', 'marriage_date') AND year(own.parsed) > year(death.parsed)
                THEN 'after_death' END AS problem
FROM texts t
LEFT JOIN readable_dates own ON own.date_text = t.date_text
LEFT JOIN readable_dates birth ON birth.date_text = t.birth_date
LEFT JOIN readable_dates death ON death.date_text = t.death_date
WHERE t.date_text <> '' AND problem IS NOT NULL
