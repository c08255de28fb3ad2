-- Every spouse of a row, second ones apart, with every marriage date of the row.
WITH lists AS (
    SELECT row_id, name, coalesce(string_split(spouse, '; '), [NULL]) AS spouses,
           coalesce(string_split(marriage_date, '; '), [NULL]) AS dates
    FROM clean_people
    WHERE spouse IS NOT NULL OR marriage_date IS NOT NULL
),
by_spouse AS (SELECT *, generate_subscripts(spouses, 1)::INT AS spouse_no FROM lists)
SELECT row_id, spouse_no, generate_subscripts(dates, 1)::INT AS date_no, name,
       spouses[spouse_no] AS spouse, unnest(dates) AS marriage_date
FROM by_spouse
WHERE contains(spouses[spouse_no], '2nd') IS NOT TRUE
