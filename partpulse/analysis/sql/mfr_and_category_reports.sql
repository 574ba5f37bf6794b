-- A group is judged like a pair, with its name as the manufacturer and its grain as the part number.
-- Names are written in hexadecimal there so that the rule on path-like manufacturers cannot catch a category.
WITH products AS (FROM ($_reportable_facts) LEFT JOIN ($_current_entries) USING (mfr_name, part_number)),
facts AS (
    SELECT date_key, hex(mfr_name) AS mfr_name, 'manufacturer' AS part_number, clicks FROM products
    UNION ALL
    SELECT date_key, hex(category), 'category', clicks FROM products
)
SELECT
    part_number AS grain, decode(unhex(mfr_name)) AS group_name, week_ord, report,
    historic_mean::DECIMAL(20, 4) AS historic_mean,
    historic_stdev::DECIMAL(20, 4) AS historic_stdev,
    confidence,
    recent_value::DECIMAL(20, 4) AS recent_value
FROM ($_weekly_reports_of_facts)
