WITH searches AS (
    SELECT DISTINCT query_id, trim(regexp_replace(lower(term), '[\s\v\x85\pZ]+', ' ', 'g')) AS term FROM search_log
)
SELECT term, count(*) AS searches, sum(count(*)) OVER ()::BIGINT AS total_searches
FROM searches
WHERE term <> ''
GROUP BY term
QUALIFY count(*) >= 0.005 * total_searches
