WITH loaded AS (SELECT DISTINCT date_ord FROM mfr_part_aggr JOIN date_dim USING (date_key)),
lost AS (
    FROM date_dim ANTI JOIN loaded USING (date_ord)
    WHERE date_ord BETWEEN (SELECT min(date_ord) FROM loaded) AND (SELECT max(date_ord) FROM loaded)
), day_sums AS (
    SELECT date_ord, mfr_name, part_number, coalesce(sum(clicks), 0)::BIGINT AS clicks FROM ($_named_facts) GROUP BY ALL
), estimates AS (
    SELECT lost.date_key, mfr_name, part_number, list_sort(list_resize(list(clicks), 5, 0))[3] AS clicks
    FROM lost JOIN day_sums ON lost.date_ord - day_sums.date_ord IN (7, 14, 21, 28, 35)
    GROUP BY ALL
), filled AS (
    WITH facts AS (
        SELECT date_key, mfr_name, part_number, clicks, NULL::DATE AS known_from FROM mfr_part_aggr
        UNION ALL
        SELECT *, NULL FROM estimates WHERE clicks > 0
    ), days AS (FROM date_dim WHERE date_ord BETWEEN 4744 AND 4990)
    SELECT * FROM ($_judge_days) WHERE margin > 0
)
SELECT
    report, date_ord, mfr_name, part_number,
    if(filled.margin IS NULL, 'caused', 'hidden') AS effect,
    coalesce(given.historic_mean, filled.historic_mean)::DECIMAL(20, 4) AS historic_mean,
    coalesce(given.historic_stdev, filled.historic_stdev)::DECIMAL(20, 4) AS historic_stdev,
    coalesce(given.confidence, filled.confidence) AS confidence,
    coalesce(given.recent_value, filled.recent_value)::DECIMAL(20, 4) AS recent_value
FROM ($_daily_reports) AS given FULL JOIN filled USING (report, date_ord, mfr_name, part_number)
WHERE given.margin IS NULL OR filled.margin IS NULL
