-- Ads and advertisers by the number of years since the advertiser's first marriage.
SELECT year::BIGINT - married AS years_married, count(DISTINCT l.name_id) AS persons,
       count(*) AS ads
FROM ad_labels l
JOIN life_years USING (name_id)
JOIN ads USING (row_id)
WHERE years_married IS NOT NULL
GROUP BY ALL
