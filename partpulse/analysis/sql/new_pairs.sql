SELECT
    sums.week_ord + 1 AS week_ord, mfr_name, part_number,
    clicks::BIGINT AS clicks_this_week,
    lag(sums.week_ord) OVER (PARTITION BY mfr_name, part_number ORDER BY sums.week_ord) AS previous_active_week
FROM ($_weekly_sums) AS sums
QUALIFY sums.week_ord BETWEEN 416 AND 450
    AND clicks > 0
    AND (previous_active_week IS NULL OR previous_active_week < sums.week_ord - 25)
