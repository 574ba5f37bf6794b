WITH reports AS ($_daily_reports)
SELECT
    date_ord, mfr_name, part_number,
    low.recent_value::DECIMAL(20, 4) AS recent_mean_clicks_per_week,
    low.recent_drop AS recent_drop_in_clicks,
    high.recent_clicks AS clicks_this_week,
    high.margin::DECIMAL(20, 4) AS delta_more_than_one_stddev,
    low.confidence_met AND high.confidence_met AS both_confident
FROM reports AS low JOIN reports AS high USING (date_ord, mfr_name, part_number)
WHERE low.report = 'underperforming' AND high.report = 'trending'
