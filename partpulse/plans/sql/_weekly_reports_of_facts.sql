-- Weekly report rows of the relation facts for as-of weeks 417 to 451.
WITH settings AS (SELECT 417 AS first_week, 451 AS last_week, 26 AS lookback, 1 AS multiplier)
SELECT * FROM ($_judge_weeks)
