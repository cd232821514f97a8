WITH stores AS (
    SELECT *, min(row_id) OVER (PARTITION BY store_id, supermarket, extracted_date) AS first_id FROM raw_stores
), products AS (
    SELECT *, min(row_id) OVER (PARTITION BY name, supermarket, extracted_date) AS first_id FROM raw_products
), checked AS (
    SELECT 'raw_stores' AS table_name, row_id, supermarket, extracted_date, first_id, unnest([
        if(store_id IS NULL, 'null_store_id', NULL),
        if(address IS NULL, 'null_address', NULL),
        if(length(store_id) > 50, 'long_store_id', NULL),
        if(length(supermarket) > 50, 'long_supermarket', NULL),
        if(store_id IS NOT NULL AND first_id < row_id, 'duplicate_key', NULL)
    ]) AS violation
    FROM stores
    UNION ALL
    SELECT 'raw_products', row_id, supermarket, extracted_date, first_id,
           CASE WHEN name IS NULL THEN 'null_name' WHEN first_id < row_id THEN 'duplicate_key' END
    FROM products
)
SELECT table_name, row_id, violation, supermarket, extracted_date,
       if(violation = 'duplicate_key', first_id, NULL) AS first_row_id
FROM checked
WHERE violation IS NOT NULL
