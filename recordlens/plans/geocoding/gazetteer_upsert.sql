-- The gazetteer after the latest good reply for each address has been merged in.
WITH winners AS (
    SELECT * FROM judged_replies
    WHERE good
    QUALIFY row_number() OVER (PARTITION BY address_key ORDER BY fetched_at DESC, reply_id DESC) = 1
)
SELECT address_key, coalesce(w.lon, k.lon) AS lon, coalesce(w.lat, k.lat) AS lat, reply_id,
       CASE WHEN reply_id IS NULL THEN 'kept'
            WHEN k.lon IS NULL THEN 'inserted'
            ELSE 'updated' END AS action
FROM known_positions k
FULL JOIN winners w USING (address_key)
