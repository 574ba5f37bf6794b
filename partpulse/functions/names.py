"""Validation, normalization and encoding of product keys (manufacturer name and part number)."""

from __future__ import annotations

import string

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    char_length,
    coalesce,
    col,
    concat,
    expr,
    lit,
    octet_length,
    translate,
    trim,
    upper,
    when,
)

from partpulse.functions.columns import with_columns_computed_once
from partpulse.sources.schemas import PAIR_KEYS

USABLE = "usable"
NORMALIZED_PAIR = ("folded_mfr_name", "folded_part_number")
# Number of rows read to build the manufacturer dictionary. The limit makes it safe to collect and broadcast.
ROWS_FOR_CODES = 20_000


def has_pair() -> Column:
    """Check that the row has a product key. Space-only part numbers and empty manufacturer names are valid."""
    return expr("part_number != '' and mfr_name is not null")


def is_path_like() -> Column:
    """Check whether the manufacturer name looks like a relative path, as left by path traversal probes of the site."""
    return expr("contains(mfr_name, '../')")


def is_reportable() -> Column:
    """Check that the row's product key is valid for all reports."""
    return has_pair() & ~is_path_like()


def verdict() -> Column:
    """Return the first reason a fact is excluded from the reports, or ``USABLE`` if there is none.

    Requires a ``date_ord`` column, which is null for dates outside the calendar.
    """
    return (
        when(col("date_ord").isNull(), "no_calendar_day")
        .when(col("part_number").isNull(), "null_part")
        .when(col("part_number") == "", "empty_part")
        .when(col("mfr_name").isNull(), "null_mfr")
        .when(is_path_like(), "path_like_mfr")
        .otherwise(USABLE)
    )


def with_normalized_names(df: DataFrame) -> DataFrame:
    """Add the ``NORMALIZED_PAIR`` columns: both keys with spaces trimmed and only ASCII letters uppercased."""
    return with_columns_computed_once(
        df, **dict(zip(NORMALIZED_PAIR, map(_normalize_name, PAIR_KEYS), strict=True))
    )


def with_encoded_manufacturers(df: DataFrame) -> DataFrame:
    """Dictionary-encode ``mfr_name`` to reduce shuffle size, for queries that do not output the name.

    Names in the first ``ROWS_FOR_CODES`` rows get numeric codes; all others are kept and prefixed with a colon.
    The encoding is therefore one-to-one regardless of which rows are read first.
    """
    name = col("mfr_name")
    sampled_names = sorted(
        {row.mfr_name for row in df.select(name).take(ROWS_FOR_CODES)} - {None}
    )
    lookup_table = pa.table(
        {
            "mfr_name": pa.array(sampled_names, pa.string()),
            "mfr_code": pa.array(range(len(sampled_names)), pa.int32()),
        }
    )
    joined_df = df.join(
        broadcast(df.sparkSession.createDataFrame(lookup_table)), "mfr_name", "left"
    )
    encoded_name = coalesce(col("mfr_code").cast("string"), concat(lit(":"), name))
    return joined_df.withColumn("mfr_name", encoded_name).select(df.columns)


def _normalize_name(column: str) -> Column:
    name = col(column)
    ascii_uppercased = translate(name, string.ascii_lowercase, string.ascii_uppercase)
    is_ascii = octet_length(name) == char_length(name)
    return trim(when(is_ascii, upper(name)).otherwise(ascii_uppercased))
