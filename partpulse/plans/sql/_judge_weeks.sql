-- Weekly report rows of the relation facts under each row of the relation
-- settings (first_week, last_week, lookback, multiplier).
WITH sums AS (
    SELECT mfr_name, part_number, week_ord AS period, sum(clicks) AS clicks
    FROM facts JOIN date_dim USING (date_key)
    WHERE part_number <> '' AND mfr_name IS NOT NULL
    GROUP BY ALL
), weeks AS (
    SELECT week_ord AS as_of, arg_min(year, calendar_date) AS year, arg_min(week_desc, calendar_date) AS week_desc
    FROM date_dim
    WHERE week_ord BETWEEN (SELECT min(first_week) FROM settings) AND (SELECT max(last_week) FROM settings)
    GROUP BY ALL
), history_sums AS (
    SELECT *, lookback - history_gap + 1 AS history_weeks
    FROM weeks, ($_rules), (SELECT DISTINCT lookback FROM settings), sums
    WHERE period BETWEEN as_of - lookback AND as_of - history_gap
), recent_sums AS (
    SELECT * FROM weeks, ($_rules), sums WHERE period BETWEEN as_of - recent_weeks AND as_of - 1
)
SELECT * EXCLUDE (first_week, last_week), as_of AS week_ord
FROM ($_figures)
JOIN weeks USING (as_of)
JOIN settings ON lookback = history_weeks + (report = 'trending')::INT
WHERE margin + historic_stdev > multiplier * historic_stdev
    AND (report = 'underperforming' OR NOT contains(mfr_name, '../'))
