-- Missing values, distinct values and lengths per column. Each sheet is joined to one blank row,
-- which is not counted, so that the columns of an empty sheet appear too.
WITH blank AS (SELECT NULL::BOOLEAN AS is_row),
cells AS (
    SELECT 'ads' AS sheet, * FROM (
        SELECT true AS is_row, COLUMNS(* EXCLUDE (row_id))::VARCHAR FROM clean_ads
        UNION ALL BY NAME FROM blank
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (is_row))))
    UNION ALL
    SELECT 'people', * FROM (
        SELECT true AS is_row, * EXCLUDE (row_id) FROM clean_people UNION ALL BY NAME FROM blank
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (is_row))))
    UNION ALL
    SELECT 'listings', * FROM (
        SELECT true AS is_row, COLUMNS(*)::VARCHAR FROM clean_listings UNION ALL BY NAME FROM blank
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (is_row))))
    UNION ALL
    SELECT 'ad_links', * FROM (
        SELECT true AS is_row, * FROM clean_ad_links UNION ALL BY NAME FROM blank
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (is_row))))
)
SELECT sheet, column_name, count(is_row) AS row_count, count(is_row) - count(cell) AS missing,
       count(DISTINCT cell) AS distinct_values,
       min(length(cell))::INT AS min_length, max(length(cell))::INT AS max_length
FROM cells
GROUP BY ALL
