WITH marked AS (
    SELECT *, lag(week_ord) OVER in_time IS DISTINCT FROM week_ord - 1 AS starts_run
    FROM ($_weekly_reports)
    WINDOW in_time AS (PARTITION BY report, mfr_name, part_number ORDER BY week_ord)
), numbered AS (
    SELECT *, sum(starts_run::INT) OVER (PARTITION BY report, mfr_name, part_number ORDER BY week_ord) AS run
    FROM marked
)
SELECT
    report, mfr_name, part_number,
    min(week_ord) AS first_week,
    max(week_ord) AS last_week,
    count(*)::INT AS weeks,
    first(week_ord ORDER BY margin DESC, week_ord) AS peak_week,
    max(margin)::DECIMAL(20, 4) AS peak_margin,
    max(week_ord) = 451 AS is_open
FROM numbered
GROUP BY report, mfr_name, part_number, run
