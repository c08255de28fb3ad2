-- Every edge of the town layer.
SELECT town, polygon, ring, x AS x1, y AS y1, lead(x) OVER along AS x2, lead(y) OVER along AS y2
FROM town_wkt_round_trip
WINDOW along AS (PARTITION BY town, polygon, ring ORDER BY position)
QUALIFY x2 IS NOT NULL
