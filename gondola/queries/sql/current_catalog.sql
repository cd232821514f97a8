SELECT id, discount_value, price, price_per_unit, name, image, url, supermarket, extracted_date,
       (max(extracted_date) OVER () - extracted_date)::INTEGER AS days_behind
FROM prod_products
QUALIFY extracted_date = max(extracted_date) OVER (PARTITION BY supermarket) AND is_active
