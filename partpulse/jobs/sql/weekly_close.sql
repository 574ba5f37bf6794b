WITH facts AS (
    SELECT date_key, mfr_name, part_number, clicks FROM ($fact_corrections_merge)
    UNION ALL
    SELECT date_key, mfr_name, part_number, clicks FROM ($fact_export_load) WHERE status = 'ok'
    UNION ALL
    SELECT date_key, mfr_name, part_number, 1 FROM ($_clicks)
), settings AS (SELECT 453 AS first_week, 453 AS last_week, 26 AS lookback, 1 AS multiplier)
SELECT report, year, week_desc, week_ord, $_combined_columns FROM ($_judge_weeks)
