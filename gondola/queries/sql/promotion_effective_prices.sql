WITH read AS (
    SELECT id, price::DOUBLE AS shelf, regexp_replace(lower(discount_value), '[\s\v\x85\pZ]', '', 'g') AS label,
           try_cast(regexp_extract_all(label, '[0-9]+') AS INTEGER[]) AS n,
           CASE WHEN list_contains(n, 0) THEN 'other'
                WHEN label SIMILAR TO '-[0-9]{1,2}%' THEN 'percent'
                WHEN label SIMILAR TO '[0-9]{1,2}x[0-9]{1,2}' AND n[1] > n[2] THEN 'multibuy'
                WHEN label SIMILAR TO '2ªunidad-[0-9]{1,2}%' THEN 'second_unit'
                ELSE 'other' END AS promo_kind
    FROM prod_products
    WHERE is_active AND price > 0 AND label NOT IN ('', 'none')
)
SELECT id, promo_kind,
       CASE promo_kind WHEN 'multibuy' THEN n[1] WHEN 'second_unit' THEN 2 ELSE 1 END AS min_units,
       CASE promo_kind WHEN 'multibuy' THEN shelf * n[2] / n[1]
                       WHEN 'second_unit' THEN shelf * (1 - n[2] / 200)
                       ELSE shelf END AS effective_price,
       CASE promo_kind WHEN 'percent' THEN shelf / (1 - n[1] / 100) ELSE shelf END AS regular_price
FROM read
