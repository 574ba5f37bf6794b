SELECT date_key, mfr_name, part_number, count(*) AS clicks
FROM ($_clicks)
WHERE received_at <= clicked_at + INTERVAL 48 HOUR
GROUP BY ALL
