-- Every product in every week from 387 to 451, with 0 clicks where it has none.
WITH sums AS ($_weekly_sums)
SELECT
    mfr_name, part_number, week_ord::INT AS week_ord,
    coalesce(clicks, 0) AS clicks,
    sums.week_ord IS NOT NULL AS active
FROM (SELECT * FROM (SELECT DISTINCT mfr_name, part_number FROM sums), range(387, 452) AS weeks (week_ord))
LEFT JOIN sums USING (mfr_name, part_number, week_ord)
