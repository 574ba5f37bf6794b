-- History ends history_gap weeks before the as-of week; the recent window is recent_weeks long.
SELECT *
FROM (VALUES ('underperforming', -1, 1, 4), ('trending', 1, 2, 1))
    AS rules (report, direction, history_gap, recent_weeks)
