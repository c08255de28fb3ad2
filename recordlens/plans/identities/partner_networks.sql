-- Each label's partners, and all labels that chains of partners reach.
WITH RECURSIVE ties AS (
    SELECT DISTINCT a.name_id, b.name_id AS partner
    FROM ad_labels a
    JOIN ad_labels b USING (row_id)
),
reached (name_id, origin) AS (
    SELECT name_id, name_id FROM ties GROUP BY name_id HAVING name_id = min(partner)
    UNION
    SELECT partner, origin FROM reached JOIN ties USING (name_id) WHERE origin < partner
),
networks AS (SELECT name_id, min(origin) AS network FROM reached GROUP BY ALL)
SELECT name_id, partners, network, count(*) OVER (PARTITION BY network) AS network_size
FROM (SELECT name_id, count(*) - 1 AS partners FROM ties GROUP BY ALL)
JOIN networks USING (name_id)
