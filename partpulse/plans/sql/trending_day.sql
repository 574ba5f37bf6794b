SELECT year, calendar_date, date_ord, $_trending_columns
FROM ($_figures_of_report_date)
WHERE report = 'trending' AND margin > 0
