WITH buckets AS (SELECT *, week_ord - 447 AS bucket FROM ($_weekly_sums) WHERE week_ord BETWEEN 447 AND 450)
SELECT * FROM ($_bucket_figures)
