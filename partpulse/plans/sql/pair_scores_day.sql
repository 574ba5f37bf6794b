SELECT
    report, mfr_name, part_number,
    CASE
        WHEN historic_mean IS NULL THEN 'no_history'
        WHEN recent_value IS NULL THEN 'no_recent'
        WHEN margin > 0 THEN 'listed'
        ELSE 'not_listed'
    END AS outcome,
    (recent_value - historic_mean)::DOUBLE / nullif(historic_stdev, 0)::DOUBLE AS z_score
FROM (SELECT DISTINCT report, mfr_name, part_number FROM ($_reportable_facts), ($_rules))
LEFT JOIN ($_figures_of_report_date) USING (report, mfr_name, part_number)
