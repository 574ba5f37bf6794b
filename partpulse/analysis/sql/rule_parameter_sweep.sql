WITH facts AS (FROM mfr_part_aggr),
settings AS (
    SELECT 417 AS first_week, 451 AS last_week, *
    FROM unnest([8, 13, 26]) AS lookbacks (lookback), unnest([0.5, 1.0, 1.5, 2.0]) AS multiples (multiplier)
)
SELECT
    report, lookback, multiplier,
    count(confidence) AS listed_rows,
    count(*) FILTER (confidence_met) AS confident_rows,
    count(DISTINCT [mfr_name, part_number]) FILTER (mfr_name IS NOT NULL) AS distinct_pairs
FROM (SELECT report, lookback, multiplier FROM settings, ($_rules))
LEFT JOIN ($_judge_weeks) USING (report, lookback, multiplier)
GROUP BY ALL
