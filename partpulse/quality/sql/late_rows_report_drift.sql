WITH facts AS ($_facts_as_loaded),
days AS (FROM date_dim WHERE date_ord BETWEEN 4744 AND 4990),
listings AS (
    SELECT *, true AS is_known FROM ($_judge_days) WHERE margin > 0
    UNION ALL
    SELECT *, false FROM ($_daily_reports)
), pairs AS (
    SELECT
        date_ord, report, mfr_name, part_number,
        bool_or(is_known) AS known,
        bool_or(NOT is_known) AS final,
        count(DISTINCT (historic_mean, historic_stdev, confidence, recent_value, recent_drop)) AS forms
    FROM listings
    GROUP BY ALL
)
SELECT
    date_ord, report,
    count(*) FILTER (known AND final) AS in_both,
    count(*) FILTER (NOT final) AS only_known,
    count(*) FILTER (NOT known) AS only_final,
    count(*) FILTER (forms > 1) AS changed
FROM (SELECT date_ord, report FROM days, ($_rules)) LEFT JOIN pairs USING (date_ord, report)
GROUP BY ALL
