WITH facts AS (SELECT *, NULL::DATE AS known_from FROM ($fact_corrections_merge)),
days AS (FROM date_dim WHERE date_ord BETWEEN 4744 AND 4990),
restated AS (SELECT report, year, calendar_date, date_ord, $_combined_columns FROM ($_judge_days) WHERE margin > 0),
published AS ($daily_backfill)
SELECT report, date_ord, mfr_name, part_number, $_restated_figures
FROM published FULL JOIN restated USING (report, date_ord, mfr_name, part_number)
WHERE published IS DISTINCT FROM restated
