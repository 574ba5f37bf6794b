-- Run 2 is the snapshot of day 4800, which discards what run 1 wrote.
WITH writes (run_no, first_day, last_day) AS (
    VALUES (1, 4744, 4799), (2, 4800, 4800), (3, 4744, 4799), (3, 4801, 4899), (4, 4900, 4990)
)
SELECT
    run_no, date_ord, calendar_date,
    count(*) FILTER (report = 'underperforming') AS underperforming_rows,
    count(*) FILTER (report = 'trending') AS trending_rows,
    run_no > 1 AS is_current
FROM writes
JOIN date_dim ON date_ord BETWEEN first_day AND last_day
LEFT JOIN (SELECT report, date_ord FROM ($daily_backfill)) USING (date_ord)
GROUP BY ALL
