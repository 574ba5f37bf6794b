-- Every calendar day with its number of fact rows.
SELECT date_dim.*, count(loaded_at) AS fact_rows FROM date_dim LEFT JOIN mfr_part_aggr USING (date_key) GROUP BY ALL
