SELECT supermarket, extracted_date, coalesce(extracted_category, 'Unknown') AS extracted_category,
       count(*) AS products
FROM raw_products
WHERE feed = 'impression'
GROUP BY 1, 2, 3
