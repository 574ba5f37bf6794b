SELECT
    date_key,
    CASE
        WHEN date_ord IS NULL THEN 'no_calendar_day'
        WHEN part_number IS NULL THEN 'null_part'
        WHEN part_number = '' THEN 'empty_part'
        WHEN mfr_name IS NULL THEN 'null_mfr'
        WHEN contains(mfr_name, '../') THEN 'path_like_mfr'
        ELSE 'usable'
    END AS verdict,
    count(*) AS row_count,
    count(*) - count(clicks) AS null_click_rows,
    count(*) - count(DISTINCT (mfr_name, part_number, clicks)) AS repeated_rows,
    count(*) FILTER ((loaded_at AT TIME ZONE 'UTC')::DATE > date_key + 1) AS late_rows,
    sum(coalesce(clicks, 0))::BIGINT AS total_clicks
FROM mfr_part_aggr LEFT JOIN date_dim USING (date_key)
GROUP BY ALL
