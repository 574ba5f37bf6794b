WITH RECURSIVE sums AS ($_weekly_sums),
clipping AS (
    SELECT mfr_name, part_number, count(*) AS all_weeks, 0 AS rounds, list(clicks) AS kept
    FROM sums
    WHERE week_ord BETWEEN 425 AND 449 AND clicks IS NOT NULL
    GROUP BY mfr_name, part_number
    UNION ALL
    SELECT
        mfr_name, part_number, all_weeks, rounds + 1,
        [x FOR x IN kept IF (n * x - total) * (n * x - total) <= 9 * (n * squares - total * total)] AS inliers
    FROM (SELECT *, len(kept) AS n, list_sum(kept) AS total, list_sum([x * x FOR x IN kept]) AS squares FROM clipping)
    WHERE len(inliers) < n
), baselines AS (
    SELECT
        mfr_name, part_number, rounds,
        count(*)::INT AS kept_weeks,
        (all_weeks - count(*))::INT AS removed_weeks,
        ($_rounded_mean)::DECIMAL(20, 4) AS clipped_mean,
        ($_rounded_stdev)::DECIMAL(20, 4) AS clipped_stdev
    FROM (FROM clipping QUALIFY rounds = max(rounds) OVER (PARTITION BY mfr_name, part_number)),
        unnest(kept) AS weeks (clicks)
    GROUP BY mfr_name, part_number, rounds, all_weeks
)
SELECT baselines.*, (clicks > clipped_mean + clipped_stdev) IS TRUE AS is_trending
FROM baselines LEFT JOIN (FROM sums WHERE week_ord = 450) USING (mfr_name, part_number)
