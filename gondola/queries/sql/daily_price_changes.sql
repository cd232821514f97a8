WITH offers AS (
    SELECT * FROM prod_products
    WHERE is_active AND price > 0
    QUALIFY id = max(id) OVER (PARTITION BY supermarket, name, extracted_date)
)
SELECT supermarket, name, extracted_date, price,
       lag(extracted_date) OVER timeline AS previous_date,
       lag(price) OVER timeline AS previous_price,
       (price - previous_price)::DOUBLE / previous_price::DOUBLE AS change_ratio
FROM offers
WINDOW timeline AS (PARTITION BY supermarket, name ORDER BY extracted_date)
QUALIFY price <> previous_price
