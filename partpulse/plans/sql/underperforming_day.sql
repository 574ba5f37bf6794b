SELECT year, calendar_date, date_ord, $_underperforming_columns
FROM ($_figures_of_report_date)
WHERE report = 'underperforming' AND margin > 0
