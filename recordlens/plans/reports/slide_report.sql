-- The size of each figure of the slide deck, and the colours that its maps use.
WITH colored (figure, color) AS (
    SELECT layer, long_color FROM marker_colors
    UNION ALL
    SELECT 'title_choropleth',
           CASE job_title
               WHEN 'Apprentices' THEN '#dbaca4'
               WHEN 'Dressmaker' THEN '#9cc1d1'
               WHEN 'Mantuamaker' THEN '#ebdc73'
               WHEN 'Milliner' THEN '#cddec5'
               WHEN 'Tailor' THEN '#6d6755'
               WHEN 'Tailoress' THEN '#88a185'
               ELSE '#f8f3d4' END
    FROM top_title_per_town
),
maps (figure) AS (
    VALUES ('title_choropleth'), ('ad_markers'), ('listing_markers'), ('person_markers')
)
SELECT maps.figure, count(colored.figure) AS row_count,
       ifnull(string_agg(DISTINCT color, ',' ORDER BY color), '') AS colors
FROM maps
LEFT JOIN colored ON colored.figure = maps.figure
GROUP BY maps.figure
UNION ALL SELECT 'ads_choropleth', count(*), NULL FROM towns
UNION ALL SELECT 'title_frequency', count(job_title), NULL FROM title_frequency
UNION ALL
SELECT chart, row_count, NULL FROM exploration_report
WHERE chart NOT IN ('town_frequency', 'title_frequency', 'married_age_curves')
