WITH typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(price, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(try_cast(price AS DOUBLE))
                THEN try_cast(price AS DOUBLE) END AS number
    FROM raw_products
    WHERE feed = 'impression'
)
SELECT supermarket, extracted_date,
       count(*) AS total_products,
       count(DISTINCT extracted_category) AS total_categories,
       count(DISTINCT source_file) AS files_processed,
       min(number) AS min_price, max(number) AS max_price, avg(number) AS avg_price,
       count(*) FILTER (discount_value <> '') AS discounts_count
FROM typed
GROUP BY ALL
