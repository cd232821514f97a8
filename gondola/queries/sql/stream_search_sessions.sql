WITH paused AS (
    SELECT *, epoch_us(searched_at) - epoch_us(lag(searched_at) OVER timeline) > 1800000000 AS starts_session
    FROM (SELECT DISTINCT * FROM search_log WHERE visitor_id IS NOT NULL)
    WINDOW timeline AS (PARTITION BY visitor_id ORDER BY searched_at, query_id)
), numbered AS (
    SELECT *, count(*) FILTER (starts_session) OVER (PARTITION BY visitor_id ORDER BY searched_at, query_id) AS turn
    FROM paused
)
SELECT visitor_id, min(searched_at) AS started_at, max(searched_at) AS ended_at, count(*) AS searches,
       first(term ORDER BY searched_at, query_id) AS first_term,
       last(term ORDER BY searched_at, query_id) AS last_term
FROM numbered
GROUP BY visitor_id, turn
