SELECT count(*) AS total_products,
       coalesce(min(price), 0)::DECIMAL(10, 2) AS min_price,
       coalesce(max(price), 0)::DECIMAL(10, 2) AS max_price,
       coalesce(avg(price), 0) AS avg_price,
       count(*) FILTER (discount_value <> '') AS discounts_count,
       (SELECT max(extracted_date) FROM prod_products) AS latest_extraction_date
FROM prod_products
WHERE is_active
