-- Clicks per product and week with facts.
SELECT mfr_name, part_number, week_ord, sum(clicks) AS clicks FROM ($_reportable_facts) GROUP BY ALL
