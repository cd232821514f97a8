WITH units (unit, base_unit, factor) AS (
    VALUES ('kg', 'kg', 1), ('kilo', 'kg', 1), ('100g', 'kg', 10), ('l', 'l', 1), ('litro', 'l', 1),
           ('100ml', 'l', 10), ('ud', 'ud', 1), ('unidad', 'ud', 1)
), read AS (
    SELECT id, regexp_replace(lower(price_per_unit), '[\s\v\x85\pZ]', '', 'g') AS label,
           regexp_extract(label, '^([0-9]+(?:\.[0-9]{3})*(?:,[0-9]{1,2})?)€/([^.]+)\.?$', ['amount', 'unit']) AS parts
    FROM prod_products
), priced AS (
    SELECT id, label, base_unit,
           try_cast(try_cast(replace(replace(parts.amount, '.', ''), ',', '.') AS DECIMAL(20, 2)) * factor
                    AS DECIMAL(14, 2)) AS unit_price
    FROM read LEFT JOIN units ON unit = parts.unit
)
SELECT id,
       CASE WHEN unit_price IS NOT NULL THEN 'ok' WHEN label <> '' THEN 'unreadable' ELSE 'missing' END AS status,
       if(unit_price IS NULL, NULL, base_unit) AS base_unit, unit_price
FROM priced
