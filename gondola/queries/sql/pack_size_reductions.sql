WITH offers AS (
    SELECT * FROM prod_products
    WHERE is_active AND price > 0
    QUALIFY id = max(id) OVER (PARTITION BY supermarket, name, extracted_date)
), units (unit, base_unit, factor) AS (
    VALUES ('g', 'g', 1), ('gr', 'g', 1), ('kg', 'g', 1000), ('ml', 'ml', 1), ('cl', 'ml', 10), ('l', 'ml', 1000),
           ('ud', 'ud', 1), ('uds', 'ud', 1)
), lives AS (
    SELECT supermarket, name, min(extracted_date) AS first_date, max(extracted_date) AS last_date,
           arg_min(price, extracted_date) AS first_price, arg_max(price, extracted_date) AS last_price,
           regexp_extract(name, '(?s)^(.*) ([0-9]+(?:,[0-9]+)?) ?([A-Za-z]+)\.?$', ['family', 'amount', 'unit'])
               AS parts
    FROM offers
    GROUP BY supermarket, name
), packs AS (
    SELECT lives.*, parts.family, base_unit,
           (try_cast(replace(parts.amount, ',', '.') AS DECIMAL(28, 10)) * factor)::DOUBLE AS size
    FROM lives JOIN units ON unit = lower(parts.unit)
)
SELECT supermarket, old.name AS old_name, new.name AS new_name, new.first_date AS change_date, base_unit,
       old.size AS old_size, new.size AS new_size, old.last_price AS old_price, new.first_price AS new_price,
       (new_price / new_size) / (old_price / old_size) AS unit_price_ratio
FROM packs old JOIN packs new USING (supermarket, family, base_unit)
WHERE 0 < new.size AND new.size < old.size AND new.first_date - old.last_date BETWEEN 1 AND 7
