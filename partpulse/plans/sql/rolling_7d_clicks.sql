SELECT
    mfr_name, part_number, day.date_ord,
    sum(clicks)::BIGINT AS clicks_7d,
    count(DISTINCT fact.date_ord)::INT AS active_days
FROM ($_reportable_facts) AS fact
JOIN date_dim AS day ON fact.date_ord BETWEEN day.date_ord - 6 AND day.date_ord
GROUP BY ALL
