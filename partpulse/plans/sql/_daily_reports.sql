-- Daily report rows for as-of days 4744 to 4990.
WITH facts AS (SELECT *, NULL::DATE AS known_from FROM mfr_part_aggr),
days AS (FROM date_dim WHERE date_ord BETWEEN 4744 AND 4990)
SELECT * FROM ($_judge_days) WHERE margin > 0
