WITH offers AS (
    SELECT *, try_cast(regexp_extract(regexp_replace(discount_value, '[\s\v\x85\pZ]', '', 'g'),
                                      '^-([0-9]{1,2})%$', 1) AS INTEGER) AS claimed_pct
    FROM prod_products
    WHERE is_active AND price > 0
    QUALIFY id = max(id) OVER (PARTITION BY supermarket, name, extracted_date)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY supermarket, name ORDER BY extracted_date)
            - row_number() OVER (PARTITION BY supermarket, name, claimed_pct ORDER BY extracted_date) AS run
    FROM offers
), episodes AS (
    SELECT supermarket, name, min(extracted_date) AS start_date, max(extracted_date) AS end_date, claimed_pct,
           arg_min(price, extracted_date) AS promo_price
    FROM numbered
    WHERE claimed_pct IS NOT NULL
    GROUP BY supermarket, name, claimed_pct, run
), compared AS (
    SELECT *, (SELECT min(price) FROM offers o
               WHERE o.supermarket = e.supermarket AND o.name = e.name
                 AND e.start_date - o.extracted_date BETWEEN 1 AND 30) AS prior_low
    FROM episodes e
)
SELECT *, 100 * (prior_low - promo_price)::DOUBLE / prior_low::DOUBLE AS real_pct,
       promo_price >= prior_low AS no_real_cut
FROM compared
