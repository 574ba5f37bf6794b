-- Every click once, with its UTC day.
SELECT DISTINCT *, (clicked_at AT TIME ZONE 'UTC')::DATE AS date_key FROM part_click_log
