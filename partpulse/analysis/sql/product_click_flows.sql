WITH reports AS ($_reports_with_click_log),
steps AS (
    SELECT
        visitor_id,
        lag(mfr_name) OVER visit AS from_mfr,
        lag(part_number) OVER visit AS from_part,
        mfr_name AS to_mfr,
        part_number AS to_part,
        epoch_us(clicked_at) - epoch_us(lag(clicked_at) OVER visit) AS micros
    FROM ($_clicks)
    WHERE visitor_id IS NOT NULL AND part_number <> '' AND NOT contains(mfr_name, '../')
    WINDOW visit AS (PARTITION BY visitor_id ORDER BY clicked_at, click_id)
), flows AS (
    SELECT from_mfr, from_part, to_mfr, to_part, count(*) AS moves, count(DISTINCT visitor_id) AS visitors
    FROM steps
    WHERE micros <= 1800000000 AND (from_mfr <> to_mfr OR from_part <> to_part)
    GROUP BY ALL
)
SELECT
    flows.*,
    moves / sum(moves) OVER (PARTITION BY from_mfr, from_part) AS move_share,
    earlier.report IS NOT NULL AS from_underperforming,
    later.report IS NOT NULL AS to_trending
FROM flows
LEFT JOIN (FROM reports WHERE report = 'underperforming') AS earlier
    ON earlier.mfr_name = from_mfr AND earlier.part_number = from_part
LEFT JOIN (FROM reports WHERE report = 'trending') AS later
    ON later.mfr_name = to_mfr AND later.part_number = to_part
