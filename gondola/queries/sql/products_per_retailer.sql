SELECT supermarket,
       count(*) AS products,
       count(price) AS priced,
       coalesce(min(price), 0)::DECIMAL(10, 2) AS min_price,
       coalesce(max(price), 0)::DECIMAL(10, 2) AS max_price,
       coalesce(avg(price), 0) AS avg_price,
       count(*) FILTER (discount_value <> '') AS discounted,
       row_number() OVER (ORDER BY count(*) DESC, supermarket)::INTEGER AS size_order
FROM prod_products
WHERE is_active
GROUP BY supermarket
