WITH split AS (
    SELECT
        line_id, file_name,
        '("(?:[^"]|"")*"|[^",]*)' AS field,
        regexp_full_match(line_text, concat_ws(',', field, field, field, field)) AS has_four_fields,
        [
            if(starts_with(raw, '"'), replace(raw[2:-2], '""', '"'), nullif(raw, ''))
            FOR raw IN regexp_extract_all(line_text || ',', field || ',', 1)
        ] AS texts
    FROM fact_export_lines
    WHERE line_no <> 1
), judged AS (
    SELECT *, CASE
        WHEN NOT has_four_fields THEN 'bad_fields'
        WHEN NOT regexp_full_match(texts[1], '\d{4}-\d\d-\d\d') OR texts[1] < '0001' THEN 'bad_date'
        WHEN try_cast(texts[1] AS DATE) IS NULL THEN 'bad_date'
        WHEN texts[4] IS NULL THEN 'ok'
        WHEN NOT regexp_full_match(texts[4], '\d+') OR try_cast(texts[4] AS BIGINT) IS NULL THEN 'bad_clicks'
        ELSE 'ok'
    END AS status
    FROM split
)
SELECT
    line_id, file_name, status,
    if(status = 'ok', texts[1], NULL)::DATE AS date_key,
    if(status = 'ok', texts[2], NULL) AS mfr_name,
    if(status = 'ok', texts[3], NULL) AS part_number,
    if(status = 'ok', texts[4], NULL)::BIGINT AS clicks
FROM judged
