"""Corpus table access, and the shared expressions that operators use to identify and split documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    when,
    xxhash64,
)

from partpulse.sources.warehouse import CATALOG_PREFIX

NUM_FOLDS = 5


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read the Parquet file or folder ``<table>.parquet`` under ``source``, or the table in ``catalog:<namespace>``."""
    if str(source).startswith(CATALOG_PREFIX):
        return spark.read.table(f"{source.removeprefix(CATALOG_PREFIX)}.{table}")
    return spark.read.parquet(f"{str(source).rstrip('/')}/{table}.parquet")


def text_or_empty() -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def decodable_text() -> Column:
    """Return the text as passed to Python: nulls become empty strings and invalid UTF-8 bytes become U+FFFD."""
    return make_valid_utf8(text_or_empty()).alias("text")


def is_held_out() -> Column:
    """Check whether a document is in the 20% holdout set excluded from all training. False if its id is null."""
    return coalesce(crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0, lit(False))


def document_key() -> Column:
    """Build a non-null key that sorts documents by ``doc_id``, nulls last.

    Rows with the same id but different text get different keys. Rows that match on both count as one document.
    """
    return struct(
        col("doc_id").isNull().alias("unnumbered"),
        coalesce(col("doc_id").cast("long"), lit(0)).alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def doc_id_from_key(key: Column) -> Column:
    """Extract the ``doc_id`` from a ``document_key``."""
    return when(~key["unnumbered"], key["doc_id"])


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a top-level column."""
    temp_name = unique_column_name(df, "record")
    packed = df.withColumn(temp_name, struct_col)
    return packed.withColumns(
        {
            field: col(temp_name)[field]
            for field in packed.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join the non-key columns of ``results``, which must be unique by ``document``; unmatched rows get nulls."""
    join_key = unique_column_name(docs, "document")
    result_col = unique_column_name(docs, "result")
    packed = results.select(
        col("document").alias(join_key),
        struct("*").dropFields("document").alias(result_col),
    )
    # Use a shuffle hash join built on the narrow side to avoid sorting the texts.
    joined = docs.withColumn(join_key, document_key()).join(
        packed.hint("shuffle_hash"), join_key, "left"
    )
    return with_struct_fields(joined, col(result_col)).drop(join_key, result_col)
