WITH buckets AS (
    SELECT mfr_name, part_number, (date_ord - 4962) // 7 AS bucket, sum(clicks) AS clicks
    FROM ($_reportable_facts)
    WHERE date_ord BETWEEN 4962 AND 4989
    GROUP BY ALL
)
SELECT * FROM ($_bucket_figures)
