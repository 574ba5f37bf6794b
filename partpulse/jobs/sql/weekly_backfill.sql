SELECT report, year, week_desc, week_ord, $_combined_columns FROM ($_weekly_reports)
