WITH cells AS (
    SELECT feed, supermarket, extracted_date,
           unnest(['name', 'discount_value', 'price', 'price_per_unit', 'image', 'url']) AS field,
           unnest([name, discount_value, price, price_per_unit, image, url]) AS content
    FROM raw_products
), shares AS (
    SELECT feed, supermarket, extracted_date, field, count(*) AS landed, count(nullif(content, '')) AS filled,
           filled / landed AS share
    FROM cells
    GROUP BY feed, supermarket, extracted_date, field
)
SELECT *, lag(share) OVER (PARTITION BY feed, supermarket, field ORDER BY extracted_date) AS previous_share,
       coalesce(2 * share < previous_share, false) AS collapsed
FROM shares
