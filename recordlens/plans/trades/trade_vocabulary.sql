WITH uses AS (
    SELECT DISTINCT row_id, job_title,
           lower(unnest(regexp_extract_all(additional_details, '\p{L}+'))) AS word
    FROM job_titles
    WHERE job_title IS NOT NULL
), counts AS (
    SELECT job_title, word, title_ads, word_ads, count(*) AS together,
           (SELECT count(DISTINCT row_id) FROM uses) AS n
    FROM uses
    JOIN (SELECT job_title, count(DISTINCT row_id) AS title_ads FROM uses GROUP BY ALL) USING (job_title)
    JOIN (SELECT word, count(DISTINCT row_id) AS word_ads FROM uses GROUP BY ALL) USING (word)
    GROUP BY job_title, word, title_ads, word_ads
), cells AS (
    SELECT *,
           unnest([together, title_ads - together, word_ads - together,
                   n - title_ads - word_ads + together]) AS seen,
           unnest([title_ads * word_ads, title_ads * (n - word_ads), (n - title_ads) * word_ads,
                   (n - title_ads) * (n - word_ads)]) / n AS expected
    FROM counts
    WHERE together * n > title_ads * word_ads
)
SELECT job_title, word, title_ads, word_ads, together, 2 * sum(seen * ln(seen / expected)) AS score
FROM cells
WHERE seen > 0
GROUP BY ALL
HAVING score >= 10.83
