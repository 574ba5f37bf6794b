-- Every fact with the first date on which it was loaded before 06:00 UTC.
SELECT *, ((loaded_at AT TIME ZONE 'UTC') + INTERVAL 18 HOUR)::DATE AS known_from FROM mfr_part_aggr
