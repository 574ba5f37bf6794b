WITH RECURSIVE weeks AS ($_zero_filled_weeks),
charts AS (
    SELECT
        mfr_name, part_number,
        ($_rounded_mean)::DECIMAL(22, 4) AS mean,
        ($_rounded_stdev)::DECIMAL(22, 4) AS stdev,
        416 AS week,
        0::DECIMAL(22, 5) AS score
    FROM weeks
    WHERE week_ord BETWEEN 391 AND 416
    GROUP BY mfr_name, part_number
    HAVING count_if(active) >= 13 AND min(clicks) < max(clicks)
    UNION ALL
    SELECT
        mfr_name, part_number, mean, stdev, week_ord,
        greatest(0, if(score > 4 * stdev, 0, score) + mean - 0.5 * stdev - clicks::BIGINT)
    FROM charts JOIN weeks USING (mfr_name, part_number)
    WHERE week_ord = week + 1
)
SELECT mfr_name, part_number, week AS week_ord, score FROM charts WHERE score > 4 * stdev
