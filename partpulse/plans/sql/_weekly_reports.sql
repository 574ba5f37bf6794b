-- Weekly report rows for as-of weeks 417 to 451.
WITH facts AS (FROM mfr_part_aggr)
SELECT * FROM ($_weekly_reports_of_facts)
