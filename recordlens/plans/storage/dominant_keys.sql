SELECT sheet, column_name, value, count(*) AS row_count,
       count(*) / sum(count(*)) OVER own_column AS share
FROM (
    SELECT 'ads' AS sheet, column_name, value
    FROM clean_ads UNPIVOT INCLUDE NULLS (value FOR column_name IN (name, city, state, ad_id, name_id))
    UNION ALL
    SELECT 'people', column_name, value
    FROM clean_people UNPIVOT INCLUDE NULLS (value FOR column_name IN (name, city, ad_id, name_id))
    UNION ALL
    SELECT 'listings', column_name, value
    FROM clean_listings UNPIVOT INCLUDE NULLS (value FOR column_name IN (name, street_address, city))
)
GROUP BY sheet, column_name, value
WINDOW own_column AS (PARTITION BY sheet, column_name)
QUALIFY 100 * count(*) > sum(count(*)) OVER own_column
