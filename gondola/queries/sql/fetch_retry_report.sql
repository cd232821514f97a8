WITH requests AS (
    SELECT supermarket, extracted_date, count(*) AS attempts, count(*) FILTER (status IS NULL) AS timeouts,
           first(coalesce(status < 400, false) ORDER BY fetched_at, fetch_id) AS at_once,
           (epoch_us(min(fetched_at) FILTER (status < 400)) - epoch_us(min(fetched_at))) / 1e6 AS waited
    FROM (SELECT DISTINCT * FROM fetch_log)
    GROUP BY supermarket, extracted_date, url, list_sort(coalesce(params, []))
)
SELECT supermarket, extracted_date, count(*) AS requests,
       sum(attempts)::BIGINT AS attempts, sum(timeouts)::BIGINT AS timeouts,
       count(*) FILTER (at_once) AS first_try,
       count(waited) FILTER (NOT at_once) AS recovered,
       count(*) FILTER (waited IS NULL) AS given_up,
       avg(waited) FILTER (NOT at_once) AS avg_recovery_seconds
FROM requests
GROUP BY ALL
