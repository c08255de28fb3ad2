-- Each reply of the lookup service once, with its status, its position and whether it is good.
WITH documents AS (
    SELECT DISTINCT reply_id, fetched_at, address,
           CASE WHEN json_valid(body) THEN body ELSE 'null' END AS document
    FROM geocoder_replies
),
fields AS (
    SELECT reply_id, fetched_at,
           upper(regexp_replace(trim(address, ' '), ' +', ' ', 'g')) AS address_key,
           CASE WHEN json_type(document, '$.status') = 'VARCHAR' THEN document ->> '$.status'
                ELSE 'UNREADABLE' END AS status,
           try_cast((document -> '$.results[0].geometry.location.lng')::VARCHAR AS DOUBLE) AS lon,
           try_cast((document -> '$.results[0].geometry.location.lat')::VARCHAR AS DOUBLE) AS lat
    FROM documents
)
SELECT *,
       coalesce(address_key <> '' AND status = 'OK' AND abs(lon) <= 180 AND abs(lat) <= 90, false)
           AS good
FROM fields
