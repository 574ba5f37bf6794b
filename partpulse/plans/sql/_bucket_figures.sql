-- The four recent sums of each pair side by side, from the relation buckets.
SELECT
    mfr_name, part_number,
    (max(clicks) FILTER (bucket = 0))::BIGINT AS bucket_0,
    (max(clicks) FILTER (bucket = 1))::BIGINT AS bucket_1,
    (max(clicks) FILTER (bucket = 2))::BIGINT AS bucket_2,
    (max(clicks) FILTER (bucket = 3))::BIGINT AS bucket_3,
    count(*)::INT AS active_buckets,
    ($_rounded_mean)::DECIMAL(20, 4) AS recent_mean,
    (arg_min_null(clicks, bucket) - arg_max_null(clicks, bucket))::BIGINT AS recent_drop
FROM buckets
GROUP BY mfr_name, part_number
