-- Daily figures, listed or not, for the rows of date_dim in the relation days.
-- A row of the relation facts counts from the as-of date known_from on, or always where that is null.
WITH dated AS (
    SELECT mfr_name, part_number, clicks, known_from, date_ord AS fact_day, week_ord AS fact_week
    FROM facts JOIN date_dim USING (date_key)
    WHERE part_number <> '' AND NOT contains(mfr_name, '../')
), seen AS NOT MATERIALIZED (
    SELECT *, date_ord AS as_of
    FROM days JOIN dated ON fact_week >= week_ord - 26 AND fact_day < date_ord
    WHERE known_from IS NULL OR known_from <= calendar_date
), history_sums AS (
    SELECT *, 27 - history_gap AS history_weeks
    FROM (SELECT as_of, week_ord, mfr_name, part_number, fact_week, sum(clicks) AS clicks FROM seen GROUP BY ALL)
    JOIN ($_rules) ON fact_week <= week_ord - history_gap
), recent_sums AS (
    SELECT report, as_of, mfr_name, part_number, (fact_day - as_of + 28) // 7 AS period, sum(clicks) AS clicks
    FROM seen JOIN ($_rules) ON as_of - fact_day <= 7 * recent_weeks
    GROUP BY ALL
)
SELECT * FROM ($_figures) JOIN days ON date_ord = as_of
