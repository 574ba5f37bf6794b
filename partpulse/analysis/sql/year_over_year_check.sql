SELECT
    report, listed.mfr_name, listed.part_number, recent_clicks,
    sum(fact.clicks)::BIGINT AS year_ago_clicks,
    recent_clicks / nullif(year_ago_clicks, 0) AS year_ratio
FROM ($_weekly_reports) AS listed
LEFT JOIN ($_named_facts) AS fact
    ON fact.mfr_name = listed.mfr_name
    AND fact.part_number = listed.part_number
    AND fact.week_ord + 52 BETWEEN if(report = 'trending', 450, 447) AND 450
WHERE listed.week_ord = 451
GROUP BY report, listed.mfr_name, listed.part_number, recent_clicks
