WITH facts AS (FROM mfr_part_aggr),
settings AS (SELECT 416 AS first_week, 451 AS last_week, 26 AS lookback, 1 AS multiplier),
days AS (SELECT date_ord, report, week_ord FROM date_dim, ($_rules) WHERE date_ord BETWEEN 4744 AND 4990),
pairs AS (
    SELECT date_ord, report, daily.margin IS NOT NULL AS by_day, weekly.margin IS NOT NULL AS by_week
    FROM ($_daily_reports) AS daily
    FULL JOIN (FROM ($_judge_weeks) JOIN days USING (report, week_ord)) AS weekly
        USING (date_ord, report, mfr_name, part_number)
)
SELECT
    date_ord, report, week_ord,
    count(*) FILTER (by_day AND by_week) AS in_both,
    count(*) FILTER (NOT by_week) AS only_daily,
    count(*) FILTER (NOT by_day) AS only_weekly
FROM days LEFT JOIN pairs USING (date_ord, report)
GROUP BY ALL
