SELECT
    time_bucket(INTERVAL 6 HOUR, clicked_at AT TIME ZONE 'UTC') - to_hours(age) AS window_start,
    window_start + INTERVAL 24 HOUR AS window_end,
    mfr_name,
    count(*) AS clicks,
    count(*) - count(visitor_id) AS anonymous_clicks
FROM ($_clicks), unnest([0, 6, 12, 18]) AS ages (age)
WHERE part_number <> '' AND NOT contains(mfr_name, '../')
GROUP BY window_start, mfr_name
