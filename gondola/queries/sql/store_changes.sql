WITH steps AS (
    SELECT name, extracted_date AS later_date,
           lag(extracted_date) OVER (PARTITION BY name ORDER BY extracted_date) AS previous_date
    FROM (SELECT DISTINCT name, extracted_date FROM prod_stores)
    QUALIFY previous_date IS NOT NULL
), stores AS (
    SELECT * FROM prod_stores QUALIFY id = max(id) OVER (PARTITION BY name, store_id, extracted_date)
), earlier AS (
    SELECT * FROM steps JOIN stores USING (name) WHERE extracted_date = previous_date
), later AS (
    SELECT * FROM steps JOIN stores USING (name) WHERE extracted_date = later_date
)
SELECT * FROM (
    SELECT name AS supermarket, store_id, later_date AS extracted_date, previous_date,
           CASE WHEN a.id IS NULL THEN 'opened' WHEN b.id IS NULL THEN 'closed' ELSE 'changed' END AS change_kind,
           change_kind = 'changed' AND (a.latitude, a.longitude) IS DISTINCT FROM (b.latitude, b.longitude) AS moved,
           change_kind = 'changed' AND a.address IS DISTINCT FROM b.address AS address_changed,
           change_kind = 'changed' AND (a.schedule, a.holidays) IS DISTINCT FROM (b.schedule, b.holidays)
               AS hours_changed
    FROM earlier a FULL JOIN later b USING (name, store_id, later_date, previous_date)
)
WHERE change_kind <> 'changed' OR moved OR address_changed OR hours_changed
