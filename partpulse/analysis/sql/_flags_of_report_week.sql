-- The pairs in the weekly reports of week 451.
SELECT
    mfr_name, part_number,
    bool_or(report = 'underperforming') AS is_underperforming,
    bool_or(report = 'trending') AS is_trending
FROM ($_weekly_reports)
WHERE week_ord = 451
GROUP BY ALL
