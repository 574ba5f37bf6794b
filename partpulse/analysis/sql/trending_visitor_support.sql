WITH per_visitor AS (
    SELECT mfr_name, part_number, visitor_id, count(*) AS clicks
    FROM ($_clicks)
    WHERE date_key BETWEEN DATE '2025-09-01' AND DATE '2025-09-07'
    GROUP BY ALL
)
SELECT
    mfr_name, part_number,
    recent_clicks AS clicks_this_week,
    count(visitor_id) AS visitors,
    coalesce(max(clicks) FILTER (visitor_id IS NULL), 0) AS anonymous_clicks,
    first(visitor_id ORDER BY clicks DESC, visitor_id) FILTER (visitor_id IS NOT NULL) AS top_visitor_id,
    coalesce(max(clicks) FILTER (visitor_id IS NOT NULL), 0) AS top_visitor_clicks,
    margin > top_visitor_clicks AS holds_without_top
FROM ($_reports_with_click_log) LEFT JOIN per_visitor USING (mfr_name, part_number)
WHERE report = 'trending'
GROUP BY mfr_name, part_number, recent_clicks, margin
