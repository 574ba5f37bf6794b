SELECT report, year, calendar_date, date_ord, $_combined_columns FROM ($_reports_with_click_log)
