-- The ads with the key under which their town is matched.
SELECT *, CASE WHEN city = 'Fennelburgh' THEN 'FENNELBURG' ELSE upper(city) END AS town_key
FROM clean_ads
