WITH windows (window_name, in_weeks, oldest, newest, expected_days) AS (
    VALUES ('underperforming_history', true, 26, 1, 182), ('trending_history', true, 26, 2, 175),
        ('recent_28d', false, 28, 1, 28), ('recent_7d', false, 7, 1, 7)
), bounds AS (
    SELECT
        *,
        if(in_weeks, week_ord, date_ord) - oldest AS first_ord,
        if(in_weeks, week_ord, date_ord) - newest AS last_ord
    FROM date_dim, windows
    WHERE date_ord BETWEEN 4744 AND 4990
)
SELECT
    bounds.date_ord, bounds.calendar_date, window_name, first_ord, last_ord, expected_days,
    count(day.date_key)::INT AS fact_days,
    coalesce(sum(day.fact_rows), 0)::BIGINT AS fact_rows,
    fact_days = expected_days AS is_complete
FROM bounds
LEFT JOIN ($_rows_per_day) AS day
    ON day.fact_rows > 0 AND if(in_weeks, day.week_ord, day.date_ord) BETWEEN first_ord AND last_ord
GROUP BY bounds.date_ord, bounds.calendar_date, window_name, first_ord, last_ord, expected_days
