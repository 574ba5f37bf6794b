WITH statuses AS (
    SELECT week_ord, mfr_name, part_number, if(count(*) = 2, 'both', min(report)) AS status
    FROM ($_weekly_reports)
    GROUP BY ALL
), earlier AS (SELECT * REPLACE (week_ord + 1 AS week_ord) FROM statuses)
SELECT
    week_ord,
    coalesce(earlier.status, 'none') AS from_status,
    coalesce(statuses.status, 'none') AS to_status,
    count(*) AS pairs
FROM earlier FULL JOIN statuses USING (week_ord, mfr_name, part_number)
WHERE week_ord BETWEEN 418 AND 451
GROUP BY ALL
