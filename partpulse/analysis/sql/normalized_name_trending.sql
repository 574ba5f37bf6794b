WITH facts AS (
    SELECT date_key, folded_mfr AS mfr_name, folded_part AS part_number, clicks, spelling, NULL::DATE AS known_from
    FROM (SELECT date_key, clicks, [mfr_name, part_number] AS spelling, $_folded_names FROM mfr_part_aggr)
), days AS (FROM date_dim WHERE calendar_date = DATE '2025-08-29')
SELECT
    mfr_name, part_number,
    historic_mean::DECIMAL(20, 4) AS historic_mean_clicks,
    historic_stdev::DECIMAL(20, 4) AS historic_std_dev,
    confidence,
    recent_clicks AS clicks_this_week,
    margin::DECIMAL(20, 4) AS delta_more_than_one_stddev,
    confidence_met,
    spellings
FROM ($_judge_days)
JOIN (SELECT mfr_name, part_number, count(DISTINCT spelling)::INT AS spellings FROM facts GROUP BY ALL)
    USING (mfr_name, part_number)
WHERE report = 'trending' AND margin > 0
