-- The Gaussian kernel density of every charted curve, summed value by value at 512 points.
WITH spreads AS (
    SELECT chart, curve, count(v) AS n, least(min(v), min(axis[1])) AS own_lo,
           greatest(max(v), max(axis[2])) AS own_hi, abs(min(v)) AS magnitude,
           if(min(v) = max(v), 0, stddev_samp(v)) AS sd,
           quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr
    FROM charted_values
    GROUP BY chart, curve
    HAVING count(v) >= 2
),
curves AS (
    SELECT chart, curve, n,
           0.9 * coalesce(nullif(least(sd, iqr / 1.34), 0), nullif(sd, 0), nullif(magnitude, 0), 1)
               * pow(n, -0.2) AS bandwidth,
           min(own_lo) OVER (PARTITION BY chart) AS lo, max(own_hi) OVER (PARTITION BY chart) AS hi
    FROM spreads
),
grid AS (
    SELECT *, lo + i * (hi - lo) / 511 AS x
    FROM (SELECT *, unnest(range(512))::INT AS i FROM curves)
),
summed AS (
    SELECT chart, curve, n, i, x, bandwidth,
           avg(exp(-pow((x - v) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS height
    FROM grid
    JOIN charted_values USING (chart, curve)
    GROUP BY ALL
)
SELECT * EXCLUDE (height), if(height < 1e-12, 0, height) AS density FROM summed
