SELECT year, week_desc, week_ord, $_trending_columns
FROM ($_weekly_reports)
WHERE report = 'trending' AND week_ord = 451
