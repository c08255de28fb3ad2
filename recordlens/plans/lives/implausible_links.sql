-- Ads that were printed before the person whose label they bear was ten, or after their death.
SELECT row_id, l.name_id, year, born, died,
       CASE WHEN year < born + 10 THEN 'too_young' WHEN year > died THEN 'after_death' END
           AS problem
FROM ad_labels l
JOIN life_years USING (name_id)
JOIN ads USING (row_id)
WHERE problem IS NOT NULL
