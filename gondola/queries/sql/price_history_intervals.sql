WITH days AS (
    SELECT *, count(*) OVER (PARTITION BY supermarket, name, extracted_date) AS copies FROM prod_products
    QUALIFY id = max(id) OVER (PARTITION BY supermarket, name, extracted_date)
), numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY supermarket ORDER BY extracted_date DESC) AS age,
           row_number() OVER (PARTITION BY supermarket, name, price, discount_value ORDER BY extracted_date DESC)
               AS turn
    FROM days
)
SELECT supermarket, name, min(extracted_date) AS valid_from, max(extracted_date) AS valid_to,
       price, discount_value, sum(copies)::BIGINT AS snapshots, min(age) = 1 AS is_current
FROM numbered
GROUP BY supermarket, name, price, discount_value, age - turn
