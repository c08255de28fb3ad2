-- Titles whose letters agree with those of a more common title around a gap of at most one.
WITH titles AS (
    SELECT job_title, count(*) AS n, upper(regexp_replace(job_title, '\PL', '', 'g')) AS letters
    FROM job_titles
    GROUP BY job_title
),
gapped AS (
    SELECT *, left(letters, i) AS head, unnest([letters[i + 1:], letters[i + 2:]]) AS tail
    FROM (SELECT *, unnest(range(length(letters) + 1)) AS i FROM titles WHERE letters <> '')
)
SELECT rare.job_title, rare.n,
       first(common.job_title ORDER BY common.n DESC, common.job_title) AS suggestion,
       max(common.n) AS suggestion_n
FROM gapped rare
JOIN gapped common USING (head, tail)
WHERE common.n > rare.n
GROUP BY ALL
