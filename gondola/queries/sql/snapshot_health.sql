WITH loads AS (
    SELECT supermarket, extracted_date, count(*) AS products,
           list_sort(list(DISTINCT (name, price, discount_value))) AS listings
    FROM prod_products
    GROUP BY ALL
), calendar AS (
    SELECT supermarket,
           unnest(generate_series(min(extracted_date), (SELECT max(extracted_date) FROM loads), INTERVAL 1 DAY))
               ::DATE AS extracted_date
    FROM loads
    GROUP BY supermarket
)
SELECT c.supermarket, c.extracted_date, coalesce(today.products, 0) AS products,
       earlier.extracted_date AS previous_date,
       CASE WHEN today.products IS NULL THEN 'missing'
            WHEN earlier.products IS NULL THEN 'first'
            WHEN 2 * today.products < earlier.products THEN 'partial'
            WHEN today.listings IS NOT DISTINCT FROM earlier.listings THEN 'frozen'
            ELSE 'ok' END AS status
FROM calendar c
LEFT JOIN loads today USING (supermarket, extracted_date)
ASOF LEFT JOIN loads earlier ON earlier.supermarket = c.supermarket AND c.extracted_date > earlier.extracted_date
