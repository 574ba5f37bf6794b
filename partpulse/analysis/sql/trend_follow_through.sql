WITH outcomes AS (
    SELECT
        report, confidence,
        direction * (coalesce(sum(fact.clicks), 0) - 4 * historic_mean) > 0 AS held,
        count(fact.date_key) = 0 AS silent
    FROM ($_weekly_reports) AS listed
    LEFT JOIN ($_named_facts) AS fact
        ON fact.mfr_name = listed.mfr_name
        AND fact.part_number = listed.part_number
        AND fact.week_ord BETWEEN as_of AND as_of + 3
    WHERE as_of <= 448
    GROUP BY report, direction, confidence, historic_mean, as_of, listed.mfr_name, listed.part_number
)
SELECT
    report, confidence,
    count(*) AS listed_rows,
    count(*) FILTER (held) AS held_rows,
    count(*) FILTER (silent) AS silent_rows,
    held_rows / listed_rows AS held_share
FROM outcomes
GROUP BY report, confidence
