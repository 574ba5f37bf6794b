WITH weeks AS (
    SELECT mfr_name, part_number, is_underperforming, is_trending, week_ord, sum(clicks)::BIGINT AS clicks
    FROM (SELECT *, unnest(range(425, 451)) AS week_ord FROM ($_flags_of_report_week))
    LEFT JOIN ($_named_facts) USING (mfr_name, part_number, week_ord)
    GROUP BY ALL
)
SELECT
    mfr_name, part_number, is_underperforming, is_trending, product_id, category, description,
    list(clicks ORDER BY week_ord) AS weekly_clicks
FROM weeks LEFT JOIN ($_current_entries) USING (mfr_name, part_number)
GROUP BY ALL
