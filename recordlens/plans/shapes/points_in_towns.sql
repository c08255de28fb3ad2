-- The town around each known position, by counting the edges that lie due east of it.
WITH level_edges AS (
    SELECT *, (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) AS side
    FROM projected_positions
    JOIN town_edges ON y BETWEEN least(y1, y2) AND greatest(y1, y2)
),
by_ring AS (
    SELECT address_key, town, polygon, ring,
           count(*) FILTER (y1 <= y AND y < y2 AND side > 0 OR y2 <= y AND y < y1 AND side < 0) % 2
               = 1 AS inside,
           bool_or(side = 0 AND x BETWEEN least(x1, x2) AND greatest(x1, x2)) AS on_ring
    FROM level_edges
    GROUP BY ALL
),
by_polygon AS (
    SELECT address_key, town, polygon, bool_or(on_ring) AS touches,
           bool_or(inside AND ring = 1) AND NOT bool_or(inside AND ring > 1) AS holds
    FROM by_ring
    GROUP BY ALL
)
SELECT address_key, x, y, coalesce(min(town) FILTER (touches), min(town) FILTER (holds)) AS town
FROM projected_positions
LEFT JOIN by_polygon USING (address_key)
GROUP BY address_key, x, y
