WITH aged AS (
    SELECT *, dense_rank() OVER (PARTITION BY supermarket ORDER BY extracted_date DESC) AS age FROM prod_products
), judged AS (
    SELECT *, is_active AND min(age) OVER (PARTITION BY supermarket, name) > 3 AS switch_off FROM aged
)
SELECT id, supermarket, name, extracted_date,
       if(switch_off, false, is_active) AS is_active,
       if(switch_off, TIMESTAMPTZ '2025-04-02 00:00:00+00', last_updated) AS last_updated
FROM judged
