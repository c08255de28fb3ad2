-- Every point of the town layer with its places: exporting and loading loses nothing.
WITH polygons AS (
    SELECT town, generate_subscripts(geometry, 1)::INT AS polygon, unnest(geometry) AS rings
    FROM towns
),
rings AS (
    SELECT town, polygon, generate_subscripts(rings, 1)::INT AS ring, unnest(rings) AS points
    FROM polygons
)
SELECT town, polygon, ring, generate_subscripts(points, 1)::INT AS position,
       unnest(points).x AS x, unnest(points).y AS y, 'EPSG:26986' AS crs
FROM rings
