WITH changes AS (
    SELECT
        mfr_name, part_number,
        (sum(clicks) FILTER (week_ord BETWEEN 443 AND 446))::BIGINT AS earlier_clicks,
        (sum(clicks) FILTER (week_ord BETWEEN 447 AND 450))::BIGINT AS recent_clicks,
        recent_clicks - earlier_clicks AS click_change
    FROM ($_zero_filled_weeks)
    GROUP BY mfr_name, part_number
)
SELECT
    mfr_name, part_number,
    (row_number() OVER (PARTITION BY mfr_name ORDER BY abs(click_change) DESC, part_number))::INT AS mfr_rank,
    earlier_clicks, recent_clicks, click_change,
    (sum(click_change) OVER (PARTITION BY mfr_name))::BIGINT AS mfr_change
FROM changes
QUALIFY mfr_rank <= 5 AND click_change <> 0
