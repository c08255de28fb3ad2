WITH persons AS (
    SELECT coalesce(ad_date, CASE WHEN ad_id = 'Quillbury1844' THEN '1844' END) AS start_text,
           spouse IS NOT NULL OR marriage_date IS NOT NULL AS marries,
           CASE WHEN marries THEN string_split(marriage_date, '; ')[1] ELSE death_date END AS end_text
    FROM merge_people
), ends AS (
    SELECT (year(a.parsed) // 10 * 10)::INTEGER AS decade, (b.parsed - a.parsed)::INTEGER AS days,
           count(*) FILTER (marries) AS married, count(*) FILTER (NOT marries) AS died_single
    FROM persons
    JOIN readable_dates a ON a.date_text = start_text
    JOIN readable_dates b ON b.date_text = end_text
    WHERE b.parsed >= a.parsed
    GROUP BY ALL
), risks AS (
    SELECT decade, days,
           (sum(married + died_single) OVER (PARTITION BY decade ORDER BY days DESC))::BIGINT AS at_risk,
           married, died_single
    FROM ends
)
SELECT *, product(1 - married / at_risk) OVER (PARTITION BY decade ORDER BY days) AS still_single
FROM risks
