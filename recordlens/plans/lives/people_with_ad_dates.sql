-- The people, with the ad dates filled in that the ad's label implies.
SELECT * REPLACE (coalesce(ad_date, CASE WHEN ad_id = 'Quillbury1844' THEN '1844' END) AS ad_date)
FROM clean_people
