SELECT
    report, mfr_name,
    count(*) AS row_count,
    count(*) FILTER (confidence_met) AS confident_count,
    format(
        '{}/mfr={}-{}', report, lower(regexp_replace(mfr_name, '[^A-Za-z0-9]+', '_', 'g'))[:40], sha256(mfr_name)[:32]
    ) AS folder
FROM ($_weekly_reports)
WHERE week_ord = 451
GROUP BY report, mfr_name
