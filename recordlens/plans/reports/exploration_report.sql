-- The size of each exploratory chart, and the number of values behind it.
WITH curves AS (
    SELECT chart AS charted, count(v) AS n FROM charted_values GROUP BY chart, curve HAVING n >= 2
),
densities (chart, charted) AS (
    VALUES ('ad_year_density', 'years'), ('title_trends', 'titles'),
           ('age_at_ad_density', 'ad ages'), ('marriage_age_density', 'marriage ages'),
           ('married_age_curves', 'married')
)
SELECT chart, 512 * count(n) AS row_count, ifnull(sum(n), 0)::BIGINT AS observations
FROM densities
LEFT JOIN curves USING (charted)
GROUP BY chart
UNION ALL SELECT 'town_frequency', count(*), ifnull(sum(n), 0)::BIGINT FROM town_frequency
UNION ALL SELECT 'title_frequency', count(*), ifnull(sum(n), 0)::BIGINT FROM title_frequency
UNION ALL SELECT 'ad_or_marriage_first', count(*), count(*) FROM ad_or_marriage_first
