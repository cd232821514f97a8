WITH lowest AS (
    SELECT extracted_date, supermarket, min(price) AS price,
           array_to_string(regexp_extract_all(strip_accents(lower(name)), '[\pL\p{Nd}]+'), ' ') AS match_key
    FROM prod_products
    WHERE is_active AND price > 0 AND match_key <> ''
    GROUP BY ALL
), moves AS (
    SELECT *, CASE sign(price - lag(price) OVER (PARTITION BY match_key, supermarket ORDER BY extracted_date))
                   WHEN 1 THEN 'up' WHEN -1 THEN 'down' END AS direction
    FROM lowest
), chances AS (
    SELECT m.supermarket AS leader, other.supermarket AS follower, m.direction,
           (SELECT min(later.extracted_date) FROM moves later
            WHERE later.match_key = m.match_key AND later.supermarket = other.supermarket
              AND later.direction = m.direction AND later.extracted_date - m.extracted_date BETWEEN 1 AND 7
           ) - m.extracted_date AS lag_days
    FROM moves m JOIN lowest other USING (match_key, extracted_date)
    WHERE m.direction IS NOT NULL AND other.supermarket <> m.supermarket
)
SELECT leader, follower, direction, count(*) AS chances, count(lag_days) AS followed, avg(lag_days) AS avg_lag_days
FROM chances
GROUP BY ALL
