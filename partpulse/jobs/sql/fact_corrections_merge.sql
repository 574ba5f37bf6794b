WITH counted AS (SELECT date_key, mfr_name, part_number, sum(clicks)::BIGINT AS clicks FROM mfr_part_aggr GROUP BY ALL)
SELECT
    coalesce(counted.date_key, winner.date_key) AS date_key,
    coalesce(counted.mfr_name, winner.mfr_name) AS mfr_name,
    coalesce(counted.part_number, winner.part_number) AS part_number,
    if(op IS NULL, counted.clicks, winner.clicks) AS clicks,
    CASE WHEN op IS NULL THEN 'kept' WHEN counted.date_key IS NULL THEN 'inserted' ELSE 'updated' END AS origin
FROM counted
FULL JOIN ($_winning_corrections) AS winner
    ON counted.date_key = winner.date_key
    AND counted.mfr_name IS NOT DISTINCT FROM winner.mfr_name
    AND counted.part_number IS NOT DISTINCT FROM winner.part_number
WHERE op IS DISTINCT FROM 'delete'
