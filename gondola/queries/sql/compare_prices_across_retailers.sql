WITH lowest AS (
    SELECT extracted_date, supermarket, min(price) AS price,
           array_to_string(regexp_extract_all(strip_accents(lower(name)), '[\pL\p{Nd}]+'), ' ') AS match_key
    FROM prod_products
    WHERE is_active AND price > 0 AND match_key <> ''
    GROUP BY ALL
)
SELECT extracted_date, match_key, count(*) AS supermarkets,
       min(price) AS min_price, max(price) AS max_price, avg(price) AS avg_price,
       first(supermarket ORDER BY price, supermarket) AS cheapest_supermarket
FROM lowest
GROUP BY ALL
HAVING count(*) >= 2
