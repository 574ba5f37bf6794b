WITH moments AS (
    SELECT
        mfr_name, part_number,
        count_if(active)::INT AS active_weeks,
        26 * sum(week_ord * clicks) - sum(week_ord) * sum(clicks) AS xy,
        26 * sum(week_ord * week_ord) - sum(week_ord) * sum(week_ord) AS xx,
        26 * sum(clicks * clicks) - sum(clicks) * sum(clicks) AS yy
    FROM ($_zero_filled_weeks)
    WHERE week_ord BETWEEN 425 AND 450
    GROUP BY mfr_name, part_number
)
SELECT
    mfr_name, part_number, active_weeks,
    (sign(xy) * ((20000 * abs(xy) + xx) // (2 * xx)) * 0.0001)::DECIMAL(20, 4) AS slope,
    (((20000 * xy * xy + xx * yy) // nullif(2 * xx * yy, 0)) * 0.0001)::DECIMAL(5, 4) AS r_squared
FROM moments
WHERE active_weeks >= 13
