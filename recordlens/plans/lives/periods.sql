-- The calendar period between any two readable dates of one row, or of namesakes.
WITH owned AS (
    SELECT DISTINCT owner, date_text, parsed
    FROM (SELECT coalesce(name, row_id::VARCHAR) AS owner,
                 unnest(list_concat([birth_date, ad_date, death_date],
                                    string_split(marriage_date, '; '))) AS date_text
          FROM people_with_ad_dates)
    JOIN readable_dates USING (date_text)
),
pairs AS (
    SELECT DISTINCT a.date_text AS start_text, b.date_text AS end_text, a.parsed AS s, b.parsed AS e
    FROM owned a
    JOIN owned b USING (owner)
)
SELECT start_text, end_text, s AS start_date, e AS end_date,
       (12 * (year(e) - year(s)) + month(e) - month(s)
        - (e > s AND day(e) < day(s))::INT + (e < s AND day(e) > day(s))::INT)::INT AS whole_months,
       (e - (s + to_months(whole_months))::DATE)::INT AS odd_days,
       whole_months / 12 + odd_days / 365.25::DOUBLE AS fractional_years
FROM pairs
