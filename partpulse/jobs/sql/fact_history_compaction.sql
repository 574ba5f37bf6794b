WITH old_days AS (
    SELECT date_key, min(date_key) OVER (PARTITION BY week_ord) AS week_start
    FROM date_dim
    QUALIFY max(date_ord) OVER (PARTITION BY week_ord) < 4990 - 28
)
SELECT
    coalesce(week_start, date_key) AS date_key, mfr_name, part_number,
    sum(clicks)::BIGINT AS clicks,
    max(loaded_at) AS loaded_at,
    if(week_start IS NULL, 'day', 'week') AS grain,
    count(*) AS source_rows
FROM mfr_part_aggr LEFT JOIN old_days USING (date_key)
GROUP BY ALL
