WITH checked AS (
    SELECT 'stage_stores' AS step, supermarket, extracted_date,
           CASE WHEN latitude SIMILAR TO '[0-9.-]+' AND try_cast(latitude AS DECIMAL(10, 8)) IS NULL
                THEN 'bad_latitude'
                WHEN longitude SIMILAR TO '[0-9.-]+' AND try_cast(longitude AS DECIMAL(11, 8)) IS NULL
                THEN 'bad_longitude'
                WHEN length(store_id) > 50 THEN 'long_store_id'
                WHEN length(supermarket) > 50 THEN 'long_supermarket' END AS reason
    FROM raw_stores
    UNION ALL
    SELECT 'stage_tile_products', supermarket, extracted_date,
           CASE WHEN regexp_matches(price, '[0-9]|^,+$')
                 AND try_cast(replace(regexp_replace(price, '[^0-9,.]', '', 'g'), ',', '.') AS DECIMAL(10, 2)) IS NULL
                THEN 'bad_price' END
    FROM raw_products
    WHERE feed = 'tile' AND name <> ''
    UNION ALL
    SELECT 'stage_impression_products', supermarket, extracted_date,
           CASE WHEN price SIMILAR TO '[0-9.]+' AND try_cast(price AS DECIMAL(10, 2)) IS NULL THEN 'bad_price' END
    FROM raw_products
    WHERE feed = 'impression'
)
SELECT step, supermarket, extracted_date, reason, count(*) AS refused,
       count(*) / sum(count(*)) OVER (PARTITION BY step, supermarket, extracted_date) AS share
FROM checked
GROUP BY step, supermarket, extracted_date, reason
QUALIFY reason IS NOT NULL
