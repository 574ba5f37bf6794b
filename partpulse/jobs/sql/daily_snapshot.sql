SELECT report, year, calendar_date, date_ord, $_combined_columns FROM ($_figures_of_report_date) WHERE margin > 0
