-- Every marker with its colour in the short list and in the long one.
WITH placed (layer, job_title) AS (
    SELECT 'listing_markers', job_title FROM located_listings WHERE lon IS NOT NULL
    UNION ALL SELECT 'ad_markers', job_title FROM located_ads WHERE lon IS NOT NULL
    UNION ALL SELECT 'person_markers', NULL FROM located_people WHERE lon IS NOT NULL
)
SELECT layer, job_title,
       CASE WHEN layer = 'person_markers' THEN '#9cc1d1'
            WHEN job_title = 'Dressmaker' THEN 'lightskyblue'
            WHEN job_title = 'Milliner' THEN 'purple'
            WHEN job_title = 'Tailoress' THEN 'yellow'
            WHEN job_title = 'Tailor' THEN 'blue'
            WHEN job_title IN ('Store Owner', 'Store owner') THEN 'lightgreen'
            WHEN job_title IN ('Milliner; Dressmaker', 'Milliner; dressmaker') THEN 'blueviolet'
            WHEN job_title IN ('Milliner; mantuamaker', 'Milliner; Mantua-Maker',
                               'Mantuamaker; Milliner') THEN 'magenta'
            WHEN job_title = 'Tailoress; apprentices' THEN 'orange' END AS short_color,
       CASE job_title
           WHEN 'Dressmaker; milliner' THEN 'blueviolet'
           WHEN 'Tailor; tailoress' THEN 'darkseagreen3'
           ELSE short_color END AS long_color
FROM placed
