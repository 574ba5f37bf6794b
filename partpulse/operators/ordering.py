"""Ranks and other running aggregates over groups of any size, up to a whole table.

A plain window sorts each group in one task. Here the rows are range-partitioned by the sort order into
blocks. Windows run within a block, and only per-block aggregates are exchanged between blocks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    desc,
    lag,
    least,
    lit,
    max_by,
    spark_partition_id,
    struct,
)

from partpulse.session import get_shuffle_partitions
from partpulse.sinks.scratch import eager_checkpoint


@dataclass(frozen=True)
class Ordering:
    """A strict ascending order on the ``by`` expressions, partitioned by the non-null ``group`` columns."""

    by: Sequence[Column | str]
    group: Sequence[str] = ()

    def in_blocks(self, df: DataFrame) -> DataFrame:
        """Add the ``block`` column the other methods need. Range bounds are sampled, so the result is checkpointed."""
        partitioned = df.repartitionByRange(*self.group, *self.by)
        return eager_checkpoint(partitioned.withColumn("block", spark_partition_id()))

    def with_running_sums(self, blocks: DataFrame, /, **values: Column) -> DataFrame:
        """For each non-null ``name=value``, add its inclusive running sum ``name`` and group total ``name_total``."""
        sums = [F.sum(value).alias(name) for name, value in values.items()]
        earlier_blocks = self._whole_group.orderBy("block").rowsBetween(
            Window.unboundedPreceding, -1
        )
        carry_columns = [
            F.sum(name).over(earlier_blocks).alias(name) for name in values
        ]
        carry_columns += [
            F.sum(name).over(self._whole_group).alias(f"{name}_total")
            for name in values
        ]

        running_window = self._own_block.orderBy(*self.by).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        block_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        columns = {}
        for name, value in values.items():
            columns[name] = F.sum(value).over(running_window) + coalesce(name, lit(0))
            columns[f"{name}_total"] = coalesce(
                f"{name}_total", F.sum(value).over(block_window)
            )
        return self._with_carried(blocks, sums, carry_columns).withColumns(columns)

    def with_least_from_here(
        self, blocks: DataFrame, name: str, value: Column
    ) -> DataFrame:
        """Add ``name``, the minimum ``value`` over the current row and all following rows in its group."""
        later_blocks = self._whole_group.orderBy(desc("block")).rowsBetween(
            Window.unboundedPreceding, -1
        )
        descending_window = self._own_block.orderBy(*map(desc, self.by))
        suffix_window = descending_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        df = self._with_carried(
            blocks,
            [F.min(value).alias(name)],
            [F.min(name).over(later_blocks).alias(name)],
        )
        return df.withColumn(name, least(F.min(value).over(suffix_window), name))

    def with_previous(self, blocks: DataFrame, name: str, value: Column) -> DataFrame:
        """Add ``name``, the previous row's ``value``, or null for a group's first row. ``value`` must be non-null."""
        last = max_by(value, struct(*self.by)).alias(name)
        df = self._with_carried(
            blocks,
            [last],
            [lag(name).over(self._whole_group.orderBy("block")).alias(name)],
        )
        return df.withColumn(
            name, coalesce(lag(value).over(self._own_block.orderBy(*self.by)), name)
        )

    def _with_carried(
        self, blocks: DataFrame, block_aggs: list[Column], carry_columns: list[Column]
    ) -> DataFrame:
        keys = ["block", *self.group]
        per_block = blocks.groupBy(*keys).agg(*block_aggs)
        carry_df = per_block.select(
            *keys, *carry_columns, count("*").over(self._whole_group).alias("blocks")
        )
        partitioned = blocks.repartitionById(
            get_shuffle_partitions(blocks.sparkSession), "block"
        )
        # Only a block's first and last group can span multiple blocks, which bounds the broadcast size.
        return partitioned.join(
            broadcast(carry_df.filter("blocks > 1").drop("blocks")), keys, "left"
        )

    @property
    def _whole_group(self) -> WindowSpec:
        return Window.partitionBy(*self.group)

    @property
    def _own_block(self) -> WindowSpec:
        return Window.partitionBy("block", *self.group)
