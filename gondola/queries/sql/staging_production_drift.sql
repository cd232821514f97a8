WITH kept AS (
    SELECT * FROM staging_products
    QUALIFY row_number() OVER (PARTITION BY supermarket, extracted_date, name ORDER BY id) = 1
), published AS (
    SELECT * FROM prod_products
    QUALIFY id = max(id) OVER (PARTITION BY supermarket, name, extracted_date)
), compared AS (
    SELECT supermarket, extracted_date,
           CASE WHEN p.id IS NULL THEN 'only_staged'
                WHEN s.id IS NULL THEN 'only_published'
                WHEN (s.discount_value, s.price, s.price_per_unit, s.image, s.url) IS DISTINCT FROM
                     (p.discount_value, p.price, p.price_per_unit, p.image, p.url) THEN 'changed'
                ELSE 'unchanged' END AS outcome
    FROM kept s FULL JOIN published p USING (supermarket, extracted_date, name)
), sizes AS (
    SELECT supermarket, extracted_date, count(*) AS staged_rows, count(*) - count(DISTINCT name) AS duplicates
    FROM staging_products
    GROUP BY ALL
)
SELECT supermarket, extracted_date, staged_rows, duplicates,
       count(*) FILTER (outcome = 'only_staged') AS only_staged,
       count(*) FILTER (outcome = 'only_published') AS only_published,
       count(*) FILTER (outcome = 'changed') AS changed,
       count(*) FILTER (outcome = 'unchanged') AS unchanged
FROM sizes JOIN compared USING (supermarket, extracted_date)
GROUP BY ALL
