-- The distinct events of each label, numbered by date.
WITH gathered (name_id, event, date_text) AS (
    SELECT name_id, 'birth', birth_date FROM clean_people
    UNION SELECT name_id, 'death', death_date FROM clean_people
    UNION SELECT name_id, 'marriage', unnest(string_split(marriage_date, '; ')) FROM clean_people
    UNION SELECT l.name_id, 'ad', a.year::VARCHAR FROM ad_labels l JOIN clean_ads a USING (row_id)
)
SELECT name_id,
       (row_number() OVER (PARTITION BY name_id ORDER BY parsed NULLS LAST, event, date_text))::INT
           AS seq,
       event, date_text, parsed AS event_date
FROM gathered
LEFT JOIN readable_dates USING (date_text)
WHERE name_id <> '' AND date_text <> ''
