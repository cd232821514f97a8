WITH stores AS (
    SELECT id, name AS supermarket, store_id, radians(latitude) AS north, radians(longitude) AS east
    FROM prod_stores
    QUALIFY extracted_date = max(extracted_date) OVER (PARTITION BY name)
        AND is_active AND abs(latitude) <= 90 AND abs(longitude) <= 180
), searches AS (
    SELECT DISTINCT query_id, radians(latitude) AS north, radians(longitude) AS east
    FROM search_log
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
), distances AS (
    SELECT query_id, id, supermarket, store_id,
           round(2 * 6371000 * asin(least(1, sqrt(
               sin((a.north - b.north) / 2) ** 2 + cos(a.north) * cos(b.north) * sin((a.east - b.east) / 2) ** 2
           ))))::INTEGER AS distance_m
    FROM searches a JOIN stores b ON b.north BETWEEN a.north - 0.002 AND a.north + 0.002
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY distance_m, id)::INTEGER AS place,
       id, supermarket, store_id, distance_m
FROM distances
WHERE distance_m <= 10000
QUALIFY place <= 3
