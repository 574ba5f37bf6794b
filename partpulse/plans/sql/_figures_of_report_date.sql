-- Daily figures, listed or not, as of 2025-08-29.
WITH facts AS (SELECT *, NULL::DATE AS known_from FROM mfr_part_aggr),
days AS (FROM date_dim WHERE calendar_date = DATE '2025-08-29')
SELECT * FROM ($_judge_days)
