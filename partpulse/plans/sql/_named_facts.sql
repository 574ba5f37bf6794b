-- Facts that name a product and a calendar day.
SELECT date_key, date_ord, week_ord, mfr_name, part_number, clicks
FROM mfr_part_aggr JOIN date_dim USING (date_key)
WHERE part_number <> '' AND mfr_name IS NOT NULL
