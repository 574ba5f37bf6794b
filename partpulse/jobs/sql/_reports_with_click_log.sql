-- Daily report rows as of 2025-09-08, with every logged click counted as a fact.
WITH facts AS (
    SELECT date_key, mfr_name, part_number, clicks, NULL::DATE AS known_from FROM mfr_part_aggr
    UNION ALL
    SELECT date_key, mfr_name, part_number, 1, NULL FROM ($_clicks)
), days AS (FROM date_dim WHERE calendar_date = DATE '2025-09-08')
SELECT * FROM ($_judge_days) WHERE margin > 0
