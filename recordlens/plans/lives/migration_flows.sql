-- The moves from birthplace to home and from home to place of death, with their distances.
WITH stations AS (
    SELECT row_id, 1 AS step, 'birth' AS kind, birth_city AS town, birth_state AS state
    FROM clean_people
    UNION ALL SELECT row_id, 2, 'home', city, state FROM clean_people
    UNION ALL SELECT row_id, 3, 'death', split_part(death_place, '; ', 1),
                     split_part(death_place, '; ', 2)
              FROM clean_people WHERE len(string_split(death_place, '; ')) = 2
),
places AS (
    SELECT row_id, step, kind,
           upper(trim(regexp_replace(
               CASE WHEN town = 'Fennelburgh' THEN 'Fennelburg' ELSE town END || ', ' || state,
               ' +', ' ', 'g'), ' ')) AS place
    FROM stations
    WHERE town <> '' AND state <> ''
),
counted AS (
    SELECT a.kind || '_to_' || b.kind AS leg, a.place AS origin, b.place AS destination,
           count(*) AS persons
    FROM places a JOIN places b ON a.row_id = b.row_id AND a.step + 1 = b.step
    GROUP BY ALL
)
SELECT counted.*, persons / sum(persons) OVER (PARTITION BY leg, origin) AS share,
       CASE WHEN a.lon IS NOT NULL AND b.lon IS NOT NULL THEN 2 * 6371 * asin(least(1, sqrt(
           sin(radians(a.lat - b.lat) / 2) ** 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lon - b.lon) / 2) ** 2
       ))) END AS distance_km
FROM counted
LEFT JOIN known_positions a ON a.address_key = origin
LEFT JOIN known_positions b ON b.address_key = destination
