-- The order of first ad and marriage, by decade of the ad.
SELECT (year(ad_date_format) // 10 * 10)::INT AS decade,
       count(*) FILTER (diff_ad_marriage > 0) AS ad_first,
       count(*) FILTER (diff_ad_marriage = 0) AS same_day,
       count(*) FILTER (diff_ad_marriage < 0) AS marriage_first,
       median(diff_ad_marriage) AS med_diff
FROM first_marriages
WHERE diff_ad_marriage IS NOT NULL
GROUP BY ALL
