"""Top-N rows and totals per group for skewed data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    row_number,
    when,
    xxhash64,
)

# With these limits, a group handled by one task has at most this many rows, or a ten-thousandth of all rows.
SMALL_GROUP_ROWS = 10_000
MAX_LARGE_GROUPS = 10_000


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in the column ``rank``.

    For a ``limit`` of up to 1,000, Spark also applies it in every task before the shuffle.
    """
    ranked = df.withColumn(
        rank, row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    )
    return ranked.filter(col(rank) <= limit)


def with_group_totals(
    df: DataFrame, key: str, /, threshold: int = SMALL_GROUP_ROWS, **totals: str
) -> DataFrame:
    """For each ``name=column``, add the column's sum over the rows with the same ``key``; null for a null key.

    A plain window would shuffle each group to one task. Groups of more than ``threshold`` rows get their totals by
    broadcast instead and stay distributed; only the others use the window sum. ``df`` is read twice.
    """
    sums = [F.sum(column).alias(name) for name, column in totals.items()]
    groups = (
        df.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(count("*").alias("group_size"), *sums)
    )
    large_groups = (
        groups.filter(col("group_size") > threshold)
        .orderBy(desc("group_size"), key)
        .limit(MAX_LARGE_GROUPS)
    )
    is_large_or_null = col("group_size").isNotNull() | col(key).isNull()
    small_group_window = Window.partitionBy(
        key, when(is_large_or_null, xxhash64(*df.columns))
    )
    total_columns = {
        name: when(is_large_or_null, col(name)).otherwise(
            F.sum(column).over(small_group_window)
        )
        for name, column in totals.items()
    }
    return (
        df.join(broadcast(large_groups), key, "left")
        .withColumns(total_columns)
        .drop("group_size")
    )
