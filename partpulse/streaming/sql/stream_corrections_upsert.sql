SELECT
    winner.date_key, winner.mfr_name, winner.part_number, correction_id, op,
    sum(fact.clicks)::BIGINT AS old_clicks,
    if(op = 'upsert', winner.clicks, NULL) AS new_clicks,
    coalesce(new_clicks, 0) - coalesce(old_clicks, 0) AS click_change
FROM ($_winning_corrections) AS winner
LEFT JOIN mfr_part_aggr AS fact
    ON fact.date_key = winner.date_key
    AND fact.mfr_name IS NOT DISTINCT FROM winner.mfr_name
    AND fact.part_number IS NOT DISTINCT FROM winner.part_number
GROUP BY winner.date_key, winner.mfr_name, winner.part_number, correction_id, op, winner.clicks
