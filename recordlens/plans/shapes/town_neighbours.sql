-- Pairs of towns with common edges.
WITH segments AS (
    SELECT DISTINCT town, list_sort([[x1, y1], [x2, y2]]) AS ends,
           sqrt((x2 - x1) ** 2 + (y2 - y1) ** 2) AS metres
    FROM town_edges
)
SELECT a.town AS town_a, b.town AS town_b, count(*) AS segments, sum(a.metres) AS border_m
FROM segments a
JOIN segments b ON a.ends = b.ends AND a.town < b.town
GROUP BY ALL
