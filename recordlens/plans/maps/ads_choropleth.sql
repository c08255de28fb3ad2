-- Each town's number of ads as a shade from 0 to 1.
WITH limited AS (SELECT *, min(number) OVER () AS lo, max(number) OVER () AS hi FROM ads_per_town)
SELECT city, number,
       CASE WHEN number IS NULL THEN NULL
            WHEN lo = hi THEN 0.5
            ELSE (number - lo) / (hi - lo) END AS shade,
       number IS NULL AS missing
FROM limited
