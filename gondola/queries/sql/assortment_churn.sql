WITH snapshots AS (
    SELECT supermarket, extracted_date, list(DISTINCT name) AS names FROM prod_products GROUP BY ALL
), compared AS (
    SELECT *, lag(extracted_date) OVER timeline AS previous_date, lag(names) OVER timeline AS previous,
           flatten(list(names) OVER (timeline ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS ever
    FROM snapshots
    WINDOW timeline AS (PARTITION BY supermarket ORDER BY extracted_date)
)
SELECT supermarket, extracted_date, previous_date,
       len(list_intersect(names, previous)) AS kept,
       len(names) - len(list_intersect(names, ever)) AS launched,
       len(names) - kept - launched AS relisted,
       len(previous) - kept AS dropped
FROM compared
WHERE previous_date IS NOT NULL
