SELECT year, week_desc, week_ord, $_underperforming_columns
FROM ($_weekly_reports)
WHERE report = 'underperforming' AND week_ord = 451
