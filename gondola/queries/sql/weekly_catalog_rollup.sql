SELECT supermarket, week_start,
       count(*) AS listings,
       count(DISTINCT name) AS product_names,
       median(price::DECIMAL(11, 3)) FILTER (price > 0) AS median_price,
       count(*) FILTER (discount_value <> '') / count(*) AS discount_share
FROM (SELECT *, date_trunc('week', extracted_date)::DATE AS week_start FROM prod_products WHERE is_active)
GROUP BY CUBE (supermarket, week_start)
HAVING count(*) > 0
