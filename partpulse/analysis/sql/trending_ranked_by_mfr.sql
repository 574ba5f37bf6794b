SELECT
    mfr_name, part_number,
    (row_number() OVER (PARTITION BY mfr_name ORDER BY margin DESC, part_number))::INT AS mfr_rank,
    recent_clicks AS clicks_this_week,
    margin::DECIMAL(20, 4) AS delta_more_than_one_stddev,
    margin::DOUBLE / (sum(margin) OVER (PARTITION BY mfr_name))::DOUBLE AS delta_share,
    confidence_met
FROM ($_figures_of_report_date)
WHERE report = 'trending' AND margin > 0
