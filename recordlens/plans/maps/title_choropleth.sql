-- The colour of each town's leading title.
SELECT city, job_title,
       CASE job_title
           WHEN 'Apprentices' THEN 'lightpink'
           WHEN 'Dressmaker' THEN 'lightskyblue'
           WHEN 'Mantuamaker' THEN 'lightgoldenrod'
           WHEN 'Milliner' THEN 'thistle'
           WHEN 'Tailor' THEN 'lightslategray'
           WHEN 'Tailoress' THEN 'darkseagreen1'
           ELSE 'white' END AS color
FROM top_title_per_town
