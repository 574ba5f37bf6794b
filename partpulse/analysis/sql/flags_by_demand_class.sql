WITH demand AS (
    SELECT mfr_name, part_number, sum(clicks)::BIGINT AS total_clicks
    FROM ($_weekly_sums)
    WHERE week_ord BETWEEN 425 AND 450
    GROUP BY ALL
    HAVING total_clicks > 0
), ranked AS (
    SELECT
        *,
        row_number() OVER by_demand AS demand_rank,
        sum(total_clicks) OVER by_demand - total_clicks AS before,
        sum(total_clicks) OVER () AS market
    FROM demand
    WINDOW by_demand AS (ORDER BY total_clicks DESC, mfr_name, part_number)
)
SELECT
    mfr_name, part_number, total_clicks, demand_rank,
    before::BIGINT AS clicks_before,
    CASE WHEN 100 * before < 80 * market THEN 'A' WHEN 100 * before < 95 * market THEN 'B' ELSE 'C' END AS demand_class,
    is_underperforming IS TRUE AS is_underperforming,
    is_trending IS TRUE AS is_trending
FROM ranked LEFT JOIN ($_flags_of_report_week) USING (mfr_name, part_number)
