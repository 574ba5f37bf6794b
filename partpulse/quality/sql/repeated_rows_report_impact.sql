WITH facts AS (SELECT DISTINCT date_key, mfr_name, part_number, clicks FROM mfr_part_aggr)
SELECT
    report, week_ord, mfr_name, part_number,
    if(once.margin IS NULL, 'caused', 'hidden') AS effect,
    coalesce(published.confidence, once.confidence) AS confidence
FROM ($_weekly_reports) AS published
FULL JOIN ($_weekly_reports_of_facts) AS once USING (report, week_ord, mfr_name, part_number)
WHERE published.margin IS NULL OR once.margin IS NULL
