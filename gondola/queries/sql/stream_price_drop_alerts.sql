WITH offers AS (
    SELECT * FROM prod_products
    WHERE is_active AND price > 0
    QUALIFY id = max(id) OVER (PARTITION BY supermarket, name, extracted_date)
)
SELECT later.id, later.supermarket, later.name, later.extracted_date, later.price,
       earlier.extracted_date AS previous_date, earlier.price AS previous_price
FROM prod_products later
ASOF JOIN offers earlier
  ON earlier.supermarket = later.supermarket AND earlier.name = later.name
 AND later.extracted_date > earlier.extracted_date
WHERE later.is_active AND later.price > 0 AND later.price <= 0.9 * earlier.price
