"""Explicit schemas for the input tables. Schema inference is not used."""

FACTS = "mfr_part_aggr"
DATES = "date_dim"
CLICK_LOG = "part_click_log"
CORRECTIONS = "mfr_part_corrections"
EXPORT_LINES = "fact_export_lines"
CATALOG = "part_catalog"
MANUFACTURERS = "mfr_dim"

SCHEMAS = {
    FACTS: "date_key date, mfr_name string, part_number string, clicks bigint, loaded_at timestamp",
    DATES: "date_key date, calendar_date date, year smallint, date_ord int, week_ord int, week_desc string",
    CLICK_LOG: (
        "click_id bigint, clicked_at timestamp, received_at timestamp, visitor_id bigint, "
        "mfr_name string, part_number string"
    ),
    CORRECTIONS: (
        "correction_id bigint, issued_at timestamp, op string, date_key date, "
        "mfr_name string, part_number string, clicks bigint"
    ),
    EXPORT_LINES: "line_id bigint, file_name string, line_no int, line_text string",
    CATALOG: (
        "product_id bigint, mfr_name string, part_number string, category string, "
        "description string, replaced_by bigint"
    ),
    MANUFACTURERS: "mfr_id bigint, mfr_name string, parent_mfr_id bigint",
}

# A product is keyed by its manufacturer/part pair; a daily count is keyed by day and pair.
PAIR_KEYS = ("mfr_name", "part_number")
DAY_PAIR_KEYS = ("date_key", *PAIR_KEYS)
# Sort keys for a pair. The higher-cardinality column comes first, so most comparisons resolve on the first key.
PART_FIRST_KEYS = ("part_number", "mfr_name")

DAILY_CLICKS_SCHEMA = (
    "date_key date, mfr_name string, part_number string, clicks bigint"
)
