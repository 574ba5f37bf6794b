SELECT
    mfr_name, part_number, week_ord,
    sum(clicks)::BIGINT AS clicks_per_week,
    count(DISTINCT date_key)::INT AS active_days,
    count(*) AS fact_rows
FROM ($_reportable_facts)
GROUP BY ALL
