-- Every text in the sheets that reads as a date, with that date and its precision.
WITH texts (date_text) AS (
    SELECT unnest([birth_date, ad_date, death_date]) FROM people_with_ad_dates
    UNION SELECT unnest(string_split(marriage_date, '; ')) FROM clean_people
    UNION SELECT year::VARCHAR FROM ads
),
months (names) AS (
    SELECT ['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september',
            'october', 'november', 'december']
),
parts AS (
    SELECT date_text, regexp_extract_all(date_text, '[^[:space:][:punct:]]+') AS words,
           words[-1] AS y, coalesce(words[-2], 'jan') AS month_word, coalesce(words[-3], '1') AS d,
           coalesce(list_position(names, lower(month_word)),
                    list_position([name[:3] FOR name IN names], lower(month_word))) AS m
    FROM texts, months
)
SELECT date_text, try_cast(y || '-' || m || '-' || d AS DATE) AS parsed,
       ['year', 'month', 'day'][len(words)] AS precision
FROM parts
WHERE len(words) <= 3 AND regexp_full_match(y, '[0-9]{4}') AND y <> '0000'
  AND regexp_full_match(month_word, '[A-Za-z]+') AND regexp_full_match(d, '[0-9]{1,2}')
  AND parsed IS NOT NULL
