SELECT id, supermarket, name, extracted_date, price,
       median(price::DECIMAL(11, 3)) OVER history AS median_price,
       CASE WHEN price >= 5 * median_price THEN 'high' WHEN 5 * price <= median_price THEN 'low' END AS direction
FROM prod_products
WHERE is_active AND price > 0
WINDOW history AS (PARTITION BY supermarket, name)
QUALIFY count(*) OVER history >= 5 AND direction IS NOT NULL
