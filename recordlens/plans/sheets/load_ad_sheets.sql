-- Each line of the CSV sheets with its status and, if that is ok, its cleaned fields.
WITH lines AS (
    SELECT DISTINCT file_name, line_no, regexp_replace(line_text, '\r$', '') AS line
    FROM ad_lines
    WHERE line_no <> 1
),
split AS (
    SELECT file_name, line_no,
           regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){14}') AS well_formed,
           [CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),', 1)] AS unquoted,
           [nullif(nullif(trim(f, ' ' || chr(9)), ''), 'NA') FOR f IN unquoted] AS fields
    FROM lines
    WHERE line <> ''
),
judged AS (
    SELECT file_name, line_no,
           CASE WHEN NOT well_formed THEN 'bad_fields'
                WHEN NOT regexp_full_match(fields[11], '[0-9]{1,4}') THEN 'bad_year'
                ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN fields END AS f
    FROM split
)
SELECT file_name, line_no, status, f[1] AS name, f[2] AS job_title, f[3] AS address, f[4] AS city,
       f[5] AS state, f[6] AS location_type, f[7] AS additional_details, f[8] AS source_type,
       f[9] AS ad_type, f[10] AS source_name, f[11]::INT AS year, f[12] AS source_location,
       f[13] AS ad_id, f[14] AS name_id
FROM judged
