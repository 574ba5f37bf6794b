-- Of each pair's catalog entries, the one with the greatest id.
SELECT * FROM part_catalog QUALIFY product_id = max(product_id) OVER (PARTITION BY mfr_name, part_number)
