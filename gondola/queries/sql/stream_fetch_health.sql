SELECT supermarket, to_timestamp(epoch_us(fetched_at) // 600000000 * 600) AS window_start,
       count(*) AS attempts,
       count(*) FILTER (status < 400) AS succeeded,
       count(*) FILTER (status >= 400) AS http_errors,
       count(*) FILTER (status IS NULL) AS timeouts,
       count(*) FILTER (status = 429) AS throttled
FROM (SELECT DISTINCT * FROM fetch_log)
GROUP BY ALL
