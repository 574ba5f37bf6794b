WITH baselines AS (
    SELECT mfr_name, part_number, as_of, $_rounded_mean AS mean, $_rounded_stdev AS stdev
    FROM (SELECT mfr_name, part_number, week_ord, sum(clicks) AS clicks FROM ($_named_facts) GROUP BY ALL)
    JOIN range(417, 452) AS weeks (as_of) ON week_ord BETWEEN as_of - 26 AND as_of - 1
    GROUP BY mfr_name, part_number, as_of
)
SELECT
    mfr_name, part_number,
    count(*)::INT AS weeks_at_risk,
    min(as_of)::INT AS first_week,
    max(as_of)::INT AS last_week,
    max(mean)::DECIMAL(20, 4) AS max_mean,
    max(stdev)::DECIMAL(20, 4) AS max_stdev
FROM baselines
WHERE abs(mean) >= 10000 OR stdev >= 10000
GROUP BY ALL
