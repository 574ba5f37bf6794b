WITH active AS (
    SELECT as_of::INT AS as_of, mfr_name, part_number, sum(clicks) FILTER (week_ord = as_of - 1) AS clicks
    FROM ($_weekly_sums) JOIN range(417, 452) AS weeks (as_of) ON week_ord BETWEEN as_of - 26 AND as_of - 1
    GROUP BY ALL
), reports AS ($_weekly_reports)
SELECT
    as_of AS week_ord, mfr_name,
    count(*) AS active_pairs,
    coalesce(sum(clicks), 0)::BIGINT AS last_week_clicks,
    count(low.report) AS underperforming_pairs,
    count(high.report) AS trending_pairs,
    count(*) FILTER (low.confidence_met) AS confident_underperforming,
    count(*) FILTER (high.confidence_met) AS confident_trending
FROM active
LEFT JOIN (FROM reports WHERE report = 'underperforming') AS low USING (as_of, mfr_name, part_number)
LEFT JOIN (FROM reports WHERE report = 'trending') AS high USING (as_of, mfr_name, part_number)
GROUP BY as_of, ROLLUP (mfr_name)
