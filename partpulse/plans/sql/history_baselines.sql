SELECT
    report, as_of::INT AS week_ord, mfr_name, part_number,
    count(*)::INT AS active_weeks,
    ($_rounded_mean)::DECIMAL(20, 4) AS historic_mean,
    ($_rounded_stdev)::DECIMAL(20, 4) AS historic_stdev,
    (100 * count(*) // (27 - history_gap))::INT AS confidence,
    confidence >= 50 AS confidence_met
FROM range(417, 452) AS weeks (as_of), ($_rules), ($_weekly_sums) AS sums
WHERE sums.week_ord BETWEEN as_of - 26 AND as_of - history_gap
GROUP BY report, history_gap, as_of, mfr_name, part_number
