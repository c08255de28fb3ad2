-- The values behind every density chart, with the least span of the chart's axis.
SELECT 'years' AS chart, 'year' AS curve, year::DOUBLE AS v, NULL::INT[] AS axis FROM ads
UNION ALL
SELECT 'titles', job_title, year, [1810, 1850] FROM job_titles
WHERE job_title IN ('Dressmaker', 'Mantuamaker', 'Milliner', 'Tailoress')
UNION ALL
SELECT 'ad ages', 'age_ad', age_ad, [0, 60] FROM ages_at_ad
UNION ALL
SELECT 'marriage ages', 'age_marriage', age_marriage, [0, 60] FROM first_marriages
UNION ALL
SELECT 'married', unnest(['age_ad', 'age_marriage']), unnest([age_ad, age_marriage]), [0, 60]
FROM first_marriages
UNION ALL
SELECT 'decades', (year(ad_date_format) // 10 * 10)::VARCHAR, age_ad, [0, 60] FROM ages_at_ad
