WITH facts AS ($_facts_as_loaded),
days AS (FROM date_dim WHERE calendar_date BETWEEN DATE '2025-08-30' AND DATE '2025-09-01')
SELECT report, year, calendar_date, date_ord, $_combined_columns FROM ($_judge_days) WHERE margin > 0
