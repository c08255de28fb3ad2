-- Couples with several researched children, and the ads that name at least two of these.
WITH children AS (
    SELECT name_id, upper(regexp_replace(father, ' +', ' ', 'g')) AS father_key,
           upper(regexp_replace(mother, ' +', ' ', 'g')) AS mother_key
    FROM clean_people
    WHERE name_id IS NOT NULL AND father IS NOT NULL AND mother IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY name_id)
),
joint AS (
    SELECT father_key, mother_key, row_id
    FROM children
    JOIN ad_labels USING (name_id)
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT father_key AS father, mother_key AS mother, count(DISTINCT name_id) AS children,
       count(DISTINCT row_id) AS joint_ads
FROM children
LEFT JOIN joint USING (father_key, mother_key)
GROUP BY ALL
HAVING count(DISTINCT name_id) > 1
