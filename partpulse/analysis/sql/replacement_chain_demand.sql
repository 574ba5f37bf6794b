-- Walks run backwards from the products without a known successor, so they never enter a loop.
WITH RECURSIVE families AS (
    SELECT product_id, product_id AS final_product_id, 0 AS hops
    FROM part_catalog
    WHERE (replaced_by IN (SELECT product_id FROM part_catalog)) IS NOT TRUE
    UNION ALL
    SELECT older.product_id, final_product_id, hops + 1
    FROM families JOIN part_catalog AS older ON older.replaced_by = families.product_id
), demand AS (
    SELECT
        product_id,
        sum(clicks) FILTER (week_ord BETWEEN 447 AND 450) AS recent,
        sum(clicks) FILTER (week_ord BETWEEN 443 AND 446) AS earlier
    FROM ($_weekly_sums) JOIN ($_current_entries) USING (mfr_name, part_number)
    GROUP BY ALL
)
SELECT
    product_id, final_product_id, hops,
    coalesce(recent, 0)::BIGINT AS own_recent,
    if(hops IS NULL, NULL, sum(coalesce(recent, 0)) OVER family)::BIGINT AS chain_recent,
    if(hops IS NULL, NULL, sum(coalesce(earlier, 0)) OVER family)::BIGINT AS chain_earlier
FROM part_catalog LEFT JOIN families USING (product_id) LEFT JOIN demand USING (product_id)
WINDOW family AS (PARTITION BY final_product_id)
