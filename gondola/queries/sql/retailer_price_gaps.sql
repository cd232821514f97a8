WITH lowest AS (
    SELECT extracted_date, supermarket, min(price) AS price,
           array_to_string(regexp_extract_all(strip_accents(lower(name)), '[\pL\p{Nd}]+'), ' ') AS match_key
    FROM prod_products
    WHERE is_active AND price > 0 AND match_key <> ''
    GROUP BY ALL
)
SELECT a.supermarket AS supermarket_a, b.supermarket AS supermarket_b,
       count(*) AS comparisons, count(DISTINCT match_key) AS products,
       count(*) FILTER (a.price < b.price) AS a_cheaper, count(*) FILTER (b.price < a.price) AS b_cheaper,
       geomean(a.price::DOUBLE / b.price::DOUBLE) AS price_ratio
FROM lowest a JOIN lowest b USING (extracted_date, match_key)
WHERE a.supermarket < b.supermarket
GROUP BY ALL
