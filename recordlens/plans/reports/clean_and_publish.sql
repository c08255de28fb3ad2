-- The size of each output of the cleaning job, and the nulls in its most telling column.
WITH sizes (output, row_count, filled) AS (
    SELECT 'job_titles', count(*), count(job_title) FROM job_titles
    UNION ALL SELECT 'linked_records', count(*), count(row_id_y) FROM linked_records
    UNION ALL SELECT 'ages_at_ad', count(*), count(age_ad) FROM ages_at_ad
    UNION ALL SELECT 'first_marriages', count(*), count(age_marriage) FROM first_marriages
    UNION ALL SELECT 'age_summary', count(*), count(med_diff) FROM age_summary
    UNION ALL SELECT 'ads_per_town', count(*), count(number) FROM ads_per_town
    UNION ALL SELECT 'top_title_per_town', count(*), count(job_title) FROM top_title_per_town
    UNION ALL SELECT 'listing_points', count(*), count(lon) FROM located_listings
    UNION ALL SELECT 'ad_points', count(*), count(lon) FROM located_ads
    UNION ALL SELECT 'person_points', count(*), count(lon) FROM located_people
)
SELECT output, row_count, row_count - filled AS missing FROM sizes
