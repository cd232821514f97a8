WITH offers AS (
    SELECT *, dense_rank() OVER (PARTITION BY supermarket ORDER BY extracted_date) AS turn
    FROM prod_products
    WHERE is_active AND price > 0
    QUALIFY id = max(id) OVER (PARTITION BY supermarket, name, extracted_date)
), links AS (
    SELECT later.supermarket, later.extracted_date, count(earlier.id) AS matched,
           coalesce(exp(avg(ln(later.price::DOUBLE / earlier.price::DOUBLE))), 1) AS link
    FROM offers later
    LEFT JOIN offers earlier
           ON earlier.supermarket = later.supermarket AND earlier.name = later.name AND earlier.turn = later.turn - 1
    GROUP BY ALL
)
SELECT *, 100 * product(link) OVER (PARTITION BY supermarket ORDER BY extracted_date) AS price_index
FROM links
