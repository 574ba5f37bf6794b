WITH facts AS ($fact_corrections_merge),
restated AS (SELECT report, year, week_desc, week_ord, $_combined_columns FROM ($_weekly_reports_of_facts)),
published AS ($weekly_backfill)
SELECT report, week_ord, mfr_name, part_number, $_restated_figures
FROM published FULL JOIN restated USING (report, week_ord, mfr_name, part_number)
WHERE published IS DISTINCT FROM restated
