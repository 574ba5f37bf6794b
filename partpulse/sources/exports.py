"""Strict parsing of CSV exports of daily click counts.

Spark's CSV reader repairs stray quotes and accepts signed numbers and short dates. Such lines must be
quarantined here, so the format is validated with regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    when,
)

from partpulse.functions.columns import with_columns_computed_once

STATUS_OK = "ok"
HEADER_LINE = 1
FIELDS = ("date_key", "mfr_name", "part_number", "clicks")

# A field is either fully quoted with inner quotes doubled, or contains no quotes or commas.
# Possessive quantifiers prevent backtracking.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_LINE_PATTERN = rf"\A{','.join([_FIELD_PATTERN] * len(FIELDS))}\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_COUNT_PATTERN = r"\A[0-9]++\z"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Drop header lines and add ``status`` and the typed ``FIELDS`` to the rest.

    The status is the first of ``bad_fields``, ``bad_date``, ``bad_clicks`` and ``ok`` that applies.
    The fields are null unless the status is ``ok``.
    """
    text = col("line_text")
    regex_fields = when(
        text.rlike(_LINE_PATTERN),
        regexp_extract_all(concat(text, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1),
    )
    raw_fields = when(text.contains('"'), regex_fields).otherwise(split(text, ","))
    tokenized = with_columns_computed_once(
        lines.filter(col("line_no") != HEADER_LINE), raw_fields=raw_fields
    )
    unquoted = with_columns_computed_once(
        tokenized,
        **{name: _unquote(get("raw_fields", i)) for i, name in enumerate(FIELDS)},
    )
    date_text = col("date_key")
    count_text = col("clicks")
    typed = with_columns_computed_once(
        unquoted,
        date=when(date_text.rlike(_DATE_PATTERN), date_text.try_cast("date")),
        count=when(count_text.rlike(_COUNT_PATTERN), count_text.try_cast("bigint")),
    )
    status = (
        when(~size("raw_fields").eqNullSafe(len(FIELDS)), "bad_fields")
        .when(col("date").isNull(), "bad_date")
        .when(count_text.isNotNull() & col("count").isNull(), "bad_clicks")
        .otherwise(STATUS_OK)
    )
    field_sources = zip(
        FIELDS, ("date", "mfr_name", "part_number", "count"), strict=True
    )
    output_columns = {
        name: when(col("status") == STATUS_OK, col(source))
        for name, source in field_sources
    }
    return (
        typed.withColumn("status", status)
        .withColumns(output_columns)
        .drop("raw_fields", "date", "count")
    )


def _unquote(field: Column) -> Column:
    """Unquote and unescape a CSV field. An empty field becomes null; a quoted empty field becomes ``''``."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).when(field != "", field)
