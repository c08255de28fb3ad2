-- The ads per web map tile, with their mean position and their most common title.
WITH tiled AS (
    SELECT row_id, lon, lat, zoom,
           least(floor(2 ** zoom * (lon + 180) / 360), 2 ** zoom - 1)::INT AS tile_x,
           floor(2 ** zoom * (1 - asinh(tan(radians(lat))) / pi()) / 2)::INT AS tile_y
    FROM (SELECT *, unnest([8, 11]) AS zoom FROM geocode_with_fallback WHERE abs(lat) <= 85)
),
title_counts AS (
    SELECT zoom, tile_x, tile_y, job_title, count(job_title) AS n
    FROM tiled
    JOIN job_titles USING (row_id)
    GROUP BY ALL
)
SELECT *
FROM (SELECT zoom, tile_x, tile_y, count(*) AS markers, avg(lon) AS lon, avg(lat) AS lat
      FROM tiled GROUP BY ALL)
JOIN (SELECT zoom, tile_x, tile_y, first(job_title ORDER BY n DESC, job_title) AS top_title
      FROM title_counts GROUP BY ALL) USING (zoom, tile_x, tile_y)
