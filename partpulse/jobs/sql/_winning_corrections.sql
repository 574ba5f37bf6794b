-- The latest valid correction of each day and pair.
SELECT *
FROM mfr_part_corrections
WHERE op IN ('upsert', 'delete')
QUALIFY row_number() OVER (PARTITION BY date_key, mfr_name, part_number ORDER BY issued_at DESC, correction_id DESC) = 1
