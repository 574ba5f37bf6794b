SELECT
    week_ord, mfr_name, part_number,
    (row_number() OVER (PARTITION BY week_ord ORDER BY recent_value - historic_mean, mfr_name, part_number))::INT
        AS week_rank,
    (historic_mean - recent_value)::DECIMAL(20, 4) AS shortfall,
    recent_drop AS recent_drop_in_clicks,
    confidence_met
FROM ($_weekly_reports)
WHERE report = 'underperforming' AND recent_drop > 0
QUALIFY week_rank <= 100
