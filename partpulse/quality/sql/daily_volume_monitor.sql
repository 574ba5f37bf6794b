WITH volumes AS ($_rows_per_day)
SELECT
    day.date_ord, day.calendar_date, day.fact_rows,
    quantile_disc(coalesce(earlier.fact_rows, 0), 0.5) AS usual_rows,
    CASE
        WHEN day.fact_rows = 0 THEN 'missing'
        WHEN day.fact_rows < 0.5 * usual_rows THEN 'low'
        WHEN day.fact_rows > 1.5 * usual_rows THEN 'high'
        ELSE 'ok'
    END AS status
FROM (SELECT *, unnest([7, 14, 21, 28, 35]) AS age FROM volumes) AS day
LEFT JOIN volumes AS earlier ON earlier.date_ord = day.date_ord - age
WHERE day.date_ord BETWEEN 4744 AND 4990
GROUP BY day.date_ord, day.calendar_date, day.fact_rows
