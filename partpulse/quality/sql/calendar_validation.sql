WITH weeks AS (
    SELECT
        week_ord,
        min(calendar_date) AS week_start,
        arg_min(date_ord, calendar_date) AS first_ord,
        arg_min(year, calendar_date) AS year,
        list(week_desc ORDER BY calendar_date) AS labels,
        list(calendar_date ORDER BY calendar_date) AS dates,
        list(date_ord ORDER BY calendar_date) AS ordinals,
        count(*) FILTER (fact_rows > 0) AS fact_days,
        sum(fact_rows) AS week_rows
    FROM ($_rows_per_day)
    GROUP BY week_ord
)
SELECT
    weeks.week_ord, week_start, weeks.year, labels[1] AS week_desc, len(dates)::INT AS calendar_days,
    dates = [week_start + n::INT FOR n IN range(7)]
        AND ordinals = [first_ord + n FOR n IN range(7)]
        AND list_unique(labels) = 1
        AND (weeks.week_ord = min(weeks.week_ord) OVER () OR eve.date_key IS NOT NULL) AS is_sound,
    fact_days::INT AS fact_days,
    week_rows::BIGINT AS fact_rows
FROM weeks
LEFT JOIN date_dim AS eve
    ON eve.calendar_date = week_start - 1 AND eve.date_ord = first_ord - 1 AND eve.week_ord = weeks.week_ord - 1
