WITH RECURSIVE listings AS (
    SELECT report, mfr_name, part_number, list(date_ord) AS listed_days
    FROM ($_daily_reports)
    WHERE confidence_met
    GROUP BY ALL
), alerts AS (
    SELECT *, list_min(listed_days) AS date_ord, 1 AS alert_no FROM listings
    UNION ALL
    SELECT
        report, mfr_name, part_number, listed_days,
        list_min([day FOR day IN listed_days IF day >= date_ord + 14]),
        alert_no + 1
    FROM alerts
    WHERE list_max(listed_days) >= date_ord + 14
)
SELECT
    * EXCLUDE (listed_days),
    len([day FOR day IN listed_days IF day - date_ord BETWEEN 1 AND 13])::INT AS suppressed
FROM alerts
