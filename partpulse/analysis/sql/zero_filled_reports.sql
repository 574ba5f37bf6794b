WITH weeks AS (FROM ($_zero_filled_weeks), ($_rules)),
baselines AS (
    SELECT
        report, direction, mfr_name, part_number,
        count_if(active)::INT AS active_weeks,
        ($_rounded_mean)::DECIMAL(20, 4) AS historic_mean,
        ($_rounded_stdev)::DECIMAL(20, 4) AS historic_stdev
    FROM weeks
    WHERE week_ord BETWEEN 425 AND 451 - history_gap
    GROUP BY report, direction, mfr_name, part_number
), recent AS (
    SELECT report, mfr_name, part_number, ($_rounded_mean)::DECIMAL(20, 4) AS recent_value
    FROM weeks
    WHERE week_ord BETWEEN 451 - recent_weeks AND 450
    GROUP BY report, mfr_name, part_number
)
SELECT * EXCLUDE (direction)
FROM baselines JOIN recent USING (report, mfr_name, part_number)
WHERE active_weeks > 0 AND direction * (recent_value - historic_mean) > historic_stdev
