-- The replies per UTC hour and status once all have arrived.
SELECT date_trunc('hour', make_timestamp(epoch_us(fetched_at))) AS hour_start, status,
       count(*) AS replies, count(*) FILTER (good) AS located
FROM judged_replies
GROUP BY ALL
