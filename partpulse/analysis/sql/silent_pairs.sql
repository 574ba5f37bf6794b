SELECT
    as_of::INT AS week_ord, mfr_name, part_number,
    max(sums.week_ord) AS last_active_week,
    (100 * count(*) // 26)::INT AS confidence,
    ($_rounded_mean)::DECIMAL(20, 4) AS historic_mean
FROM ($_weekly_sums) AS sums
JOIN range(417, 452) AS weeks (as_of) ON sums.week_ord BETWEEN as_of - 26 AND as_of - 1
GROUP BY as_of, mfr_name, part_number
HAVING count(*) >= 13 AND last_active_week < as_of - 4
