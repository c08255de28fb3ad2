-- Which of the two events came first.
SELECT name, spouse, marriage_date, birth_date, ad_date, age_ad, age_marriage,
       sign(age_marriage - age_ad)::INT AS side
FROM first_marriages
WHERE age_ad IS NOT NULL AND age_marriage IS NOT NULL
