WITH fixed AS (
    SELECT row_id, a.name, a.ad_id, a.year, f.name_id, count(*) OVER (PARTITION BY a.ad_id) AS bearers
    FROM clean_ads a JOIN apply_name_fixes f USING (row_id)
), named AS (
    SELECT ad_id, year, unnest(string_split(name_id, '; ')) AS name_id FROM fixed
), persons AS (
    SELECT *, count(*) OVER (PARTITION BY name_id) AS bearers FROM clean_people
)
SELECT 'ads' AS sheet, row_id, 'no_ad_id' AS rule, ad_id AS value FROM fixed WHERE ad_id IS NULL
UNION ALL
SELECT 'ads', row_id, 'shared_ad_id', ad_id FROM fixed WHERE ad_id <> 'Quillbury1844' AND bearers > 1
UNION ALL
SELECT 'ads', row_id, 'unpaired_names', name_id FROM fixed
WHERE coalesce(len(string_split(name_id, '; ')), 0) <> coalesce(len(string_split(name, '; ')), 0)
UNION ALL
SELECT 'people', row_id, 'no_name_id', name_id FROM persons WHERE name_id IS NULL
UNION ALL
SELECT 'people', row_id, 'shared_name_id', name_id FROM persons WHERE name_id IS NOT NULL AND bearers > 1
UNION ALL
SELECT 'people', row_id, 'bad_confidence', confidence FROM persons
WHERE confidence NOT IN ('low', 'medium', 'high')
UNION ALL
SELECT 'people', row_id, 'unknown_ad', ad_id FROM persons ANTI JOIN fixed USING (ad_id)
WHERE ad_id IS NOT NULL
UNION ALL
SELECT 'people', row_id, 'foreign_ad', ad_id
FROM persons SEMI JOIN fixed USING (ad_id) ANTI JOIN named USING (ad_id, name_id)
WHERE name_id IS NOT NULL
UNION ALL
SELECT 'people', row_id, 'earlier_ad', ad_date
FROM persons JOIN parse_partial_dates USING (row_id)
JOIN (SELECT name_id, min(year) AS first_year FROM named GROUP BY ALL) USING (name_id)
WHERE field = 'ad_date' AND year(parsed) > first_year
