-- The median and mean of the three age measures.
SELECT median(age_marriage) AS med_marriage_age, avg(age_marriage) AS mean_marriage_age,
       (SELECT median(age_ad) FROM ages_at_ad) AS med_ad_age,
       (SELECT avg(age_ad) FROM ages_at_ad) AS mean_ad_age,
       median(diff_ad_marriage) AS med_diff, avg(diff_ad_marriage) AS mean_diff
FROM first_marriages
