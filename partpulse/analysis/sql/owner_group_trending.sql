WITH RECURSIVE walks AS (
    SELECT mfr_name, [mfr_id] AS path, parent_mfr_id AS next_id FROM mfr_dim
    UNION ALL
    SELECT walks.mfr_name, list_append(path, mfr_id), parent_mfr_id
    FROM walks JOIN mfr_dim ON mfr_id = next_id
    WHERE NOT list_contains(path, next_id)
), owners AS (
    SELECT
        mfr_name,
        if(list_contains(path, next_id), list_min(path[list_position(path, next_id):]), path[-1]) AS owner_id
    FROM walks
    QUALIFY len(path) = max(len(path)) OVER (PARTITION BY mfr_name)
), sums AS (
    SELECT owner_id, week_ord, sum(clicks) AS clicks FROM ($_reportable_facts) JOIN owners USING (mfr_name) GROUP BY ALL
), baselines AS (
    SELECT
        owner_id,
        ($_rounded_mean)::DECIMAL(20, 4) AS historic_mean,
        ($_rounded_stdev)::DECIMAL(20, 4) AS historic_stdev
    FROM sums
    WHERE week_ord BETWEEN 425 AND 449
    GROUP BY owner_id
)
SELECT *, (clicks_this_week > historic_mean + historic_stdev) IS TRUE AS is_trending
FROM (SELECT owner_id, count(*) AS members FROM owners GROUP BY ALL)
LEFT JOIN baselines USING (owner_id)
LEFT JOIN (SELECT owner_id, clicks::BIGINT AS clicks_this_week FROM sums WHERE week_ord = 450) USING (owner_id)
