WITH price_units (unit, base_unit, factor) AS (
    VALUES ('kg', 'kg', 1), ('kilo', 'kg', 1), ('100g', 'kg', 10), ('l', 'l', 1), ('litro', 'l', 1),
           ('100ml', 'l', 10), ('ud', 'ud', 1), ('unidad', 'ud', 1)
), size_units (unit, base_unit, factor, divisor) AS (
    VALUES ('g', 'kg', 1, 1000), ('gr', 'kg', 1, 1000), ('kg', 'kg', 1000, 1000), ('ml', 'l', 1, 1000),
           ('cl', 'l', 10, 1000), ('l', 'l', 1000, 1000), ('ud', 'ud', 1, 1), ('uds', 'ud', 1, 1)
), offers AS (
    SELECT *, try_cast(replace(regexp_replace(price, '[^0-9,.]', '', 'g'), ',', '.') AS DECIMAL(10, 2)) AS parsed,
           regexp_extract(regexp_replace(lower(price_per_unit), '[\s\v\x85\pZ]', '', 'g'),
                          '^([0-9]+(?:\.[0-9]{3})*(?:,[0-9]{1,2})?)€/([^.]+)\.?$', ['amount', 'unit']) AS label,
           regexp_extract(name, ' ([0-9]+(?:,[0-9]+)?) ?([A-Za-z]+)\.?$', ['amount', 'unit']) AS pack
    FROM raw_products
    WHERE feed = 'tile' AND parsed > 0
), implied AS (
    SELECT row_id, supermarket, name, extracted_date, price AS price_label, parsed AS price, price_per_unit,
           try_cast(try_cast(replace(replace(label.amount, '.', ''), ',', '.') AS DECIMAL(20, 2)) * p.factor
                    AS DECIMAL(14, 2))::DOUBLE
           * ((try_cast(replace(pack.amount, ',', '.') AS DECIMAL(28, 10)) * s.factor)::DOUBLE / s.divisor)
               AS implied_price
    FROM offers
    JOIN price_units p ON p.unit = label.unit
    JOIN size_units s ON s.unit = lower(pack.unit) AND s.base_unit = p.base_unit
)
SELECT * FROM implied WHERE implied_price > 0 AND (price >= 2 * implied_price OR 2 * price <= implied_price)
