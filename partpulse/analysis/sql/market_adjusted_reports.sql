WITH shares AS (
    SELECT mfr_name, part_number, week_ord AS week, coalesce(clicks, 0) / sum(clicks) OVER market AS share
    FROM ($_weekly_sums)
    WINDOW market AS (PARTITION BY week_ord)
    QUALIFY sum(clicks) OVER market > 0
)
SELECT
    report, as_of::INT AS week_ord, mfr_name, part_number,
    avg(share) FILTER (week <= as_of - history_gap) AS mean_share,
    stddev_pop(share) FILTER (week <= as_of - history_gap) AS stdev_share,
    avg(share) FILTER (week >= as_of - recent_weeks) AS recent_share
FROM shares, range(417, 452) AS weeks (as_of), ($_rules)
WHERE week BETWEEN as_of - 26 AND as_of - 1
GROUP BY report, direction, as_of, mfr_name, part_number
HAVING direction * (recent_share - mean_share) - stdev_share > 1e-6 * abs(mean_share)
