WITH stores AS (
    SELECT id, name AS supermarket, store_id, radians(latitude) AS north, radians(longitude) AS east
    FROM prod_stores
    QUALIFY extracted_date = max(extracted_date) OVER (PARTITION BY name)
        AND is_active AND abs(latitude) <= 90 AND abs(longitude) <= 180
), rivals AS (
    SELECT a.id, b.supermarket AS rival,
           round(2 * 6371000 * asin(least(1, sqrt(
               sin((a.north - b.north) / 2) ** 2 + cos(a.north) * cos(b.north) * sin((a.east - b.east) / 2) ** 2
           ))))::INTEGER AS distance_m
    FROM stores a JOIN stores b ON b.north BETWEEN a.north - 0.0002 AND a.north + 0.0002
    WHERE a.supermarket <> b.supermarket AND distance_m <= 1000
)
SELECT id, supermarket, store_id, count(rival) AS rival_stores, count(DISTINCT rival) AS rival_supermarkets,
       min(distance_m) AS nearest_rival_m
FROM stores LEFT JOIN rivals USING (id)
GROUP BY ALL
