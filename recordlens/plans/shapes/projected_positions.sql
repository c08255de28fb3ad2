-- The known positions in the state plane: a Lambert conformal conic, by isometric latitudes.
WITH ellipsoid AS (SELECT 1 / 298.257222101::DOUBLE AS f, sqrt(2 * f - f * f) AS e),
parallels AS (
    SELECT e, [radians(41), radians(41 + 43 / 60), radians(42 + 41 / 60)] AS phis,
           [asinh(tan(p)) - e * atanh(e * sin(p)) FOR p IN phis] AS psi,
           [cos(p) / sqrt(1 - (e * sin(p)) ** 2) FOR p IN phis] AS m
    FROM ellipsoid
),
cone AS (
    SELECT e, ln(m[2] / m[3]) / (psi[3] - psi[2]) AS n, 6378137 * m[2] * exp(n * psi[2]) / n AS k,
           k * exp(-n * psi[1]) AS origin_radius
    FROM parallels
),
polar AS (
    SELECT address_key, origin_radius, n * radians(lon + 71.5) AS theta,
           CASE WHEN lat > -90
                THEN k * exp(-n * (asinh(tan(radians(lat))) - e * atanh(e * sin(radians(lat)))))
           END AS radius
    FROM known_positions, cone
)
SELECT address_key, 200000 + radius * sin(theta) AS x,
       750000 + origin_radius - radius * cos(theta) AS y
FROM polar
