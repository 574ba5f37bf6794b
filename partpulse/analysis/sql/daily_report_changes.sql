WITH today AS (SELECT report, date_ord, mfr_name, part_number, confidence FROM ($_daily_reports)),
yesterday AS (SELECT * REPLACE (date_ord + 1 AS date_ord) FROM today)
SELECT
    report, date_ord, mfr_name, part_number,
    if(today.confidence IS NULL, 'left', 'entered') AS change,
    coalesce(today.confidence, yesterday.confidence) AS confidence
FROM today FULL JOIN yesterday USING (report, date_ord, mfr_name, part_number)
WHERE date_ord BETWEEN 4745 AND 4990 AND (today.confidence IS NULL OR yesterday.confidence IS NULL)
