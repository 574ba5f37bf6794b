WITH thresholds AS (
    SELECT mfr_name, part_number, ($_rounded_mean + $_rounded_stdev)::DECIMAL(20, 4) AS threshold
    FROM ($_weekly_sums)
    WHERE week_ord BETWEEN 427 AND 451
    GROUP BY mfr_name, part_number
    HAVING count(*) >= 13
), counted AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY mfr_name, part_number ORDER BY clicked_at, click_id) AS so_far
    FROM ($_clicks)
    WHERE date_key BETWEEN DATE '2025-09-01' AND DATE '2025-09-07'
)
SELECT
    mfr_name, part_number, threshold,
    arg_min(click_id, so_far) AS click_id,
    arg_min(clicked_at, so_far) AT TIME ZONE 'UTC' AS crossed_at,
    max(so_far) AS clicks_this_week
FROM counted JOIN thresholds USING (mfr_name, part_number)
WHERE so_far > threshold
GROUP BY ALL
