-- Report figures from two relations of click sums per report, as_of ordinal, pair and period:
-- history_sums and recent_sums.
SELECT
    *,
    confidence >= 50 AS confidence_met,
    direction * (recent_value - historic_mean) - historic_stdev AS margin
FROM (
    SELECT
        report, direction, as_of, mfr_name, part_number,
        $_rounded_mean AS historic_mean,
        $_rounded_stdev AS historic_stdev,
        (100 * count(*) // history_weeks)::INT AS confidence,
        history_weeks
    FROM history_sums
    GROUP BY report, direction, as_of, mfr_name, part_number, history_weeks
)
LEFT JOIN (
    SELECT
        report, as_of, mfr_name, part_number,
        $_rounded_mean AS recent_value,
        sum(clicks)::BIGINT AS recent_clicks,
        (arg_min_null(clicks, period) - arg_max_null(clicks, period))::BIGINT AS recent_drop
    FROM recent_sums
    GROUP BY report, as_of, mfr_name, part_number
) USING (report, as_of, mfr_name, part_number)
