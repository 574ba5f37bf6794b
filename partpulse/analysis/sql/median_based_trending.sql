WITH sums AS (SELECT * REPLACE (clicks::DECIMAL(20, 2) AS clicks) FROM ($_weekly_sums) WHERE clicks IS NOT NULL),
histories AS (
    SELECT
        latest.week_ord + 1 AS week_ord, mfr_name, part_number,
        latest.clicks::BIGINT AS clicks_this_week,
        earlier.clicks,
        median(earlier.clicks) OVER (PARTITION BY latest.week_ord, mfr_name, part_number) AS median_clicks
    FROM sums AS latest JOIN sums AS earlier USING (mfr_name, part_number)
    WHERE latest.week_ord BETWEEN 416 AND 450 AND latest.week_ord - earlier.week_ord BETWEEN 1 AND 25
)
SELECT
    week_ord, mfr_name, part_number, median_clicks,
    median(abs(clicks - median_clicks))::DECIMAL(20, 2) AS median_deviation,
    clicks_this_week
FROM histories
GROUP BY ALL
HAVING count(*) >= 13 AND clicks_this_week > median_clicks + 3 * greatest(median_deviation, 1)
