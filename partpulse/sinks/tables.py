"""Output tables stored as plain Parquet folders that any engine can read. Each supports one writer at a time."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from partpulse.folders import Folder
from partpulse.functions.columns import column_types, conform_to_schema, union_all
from partpulse.operators.partitions import (
    STORED_BYTES_PER_TASK,
    repartition_by_load,
    estimate_num_partitions,
)
from partpulse.session import get_shuffle_partitions, temporary_defaults

# Target number of upserted and deleted rows per merge task. At a few hundred bytes per row, a task sorts tens of MB.
CHANGED_ROWS_PER_TASK = 2**16


class Table:
    """A Parquet table with an explicit schema, optionally partitioned by one non-null column."""

    def __init__(
        self, folder: Folder, schema: str, partition_by: str | None = None
    ) -> None:
        self.folder = folder
        self.schema = schema
        self.partition_by = partition_by

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        if not self.folder.exists():
            return self._no_rows()
        spark = self.folder.spark
        # By default, partition discovery runs one task per partition.
        conf = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": get_shuffle_partitions(
                spark
            )
        }
        with temporary_defaults(spark, conf):
            return conform_to_schema(
                spark.read.schema(self.schema).parquet(self.folder.path), self.schema
            )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        self._writer(rows).mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).parquet(self.folder.path)

    def clear(self) -> None:
        """Truncate the table."""
        self.replace(self._no_rows())

    def _no_rows(self) -> DataFrame:
        columns = (
            f"cast(null as {data_type}) as {name}"
            for name, data_type in column_types(self.schema).items()
        )
        # limit(0) lets the optimizer detect the empty relation and eliminate joins against it.
        return self.folder.spark.range(0).selectExpr(*columns).limit(0)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        writer = conform_to_schema(rows, self.schema).write
        return writer.partitionBy(self.partition_by) if self.partition_by else writer


class PartitionedTable(Table):
    """A table partitioned by a date, ordinal or ID. Updates rewrite only the affected partitions."""

    def __init__(self, folder: Folder, schema: str, partition_by: str) -> None:
        super().__init__(folder, schema, partition_by)
        self._staged = Table(folder / "_staged", schema)

    def reset_to(self, rows: DataFrame, value: object) -> None:
        """Overwrite the entire table with ``rows``, which must all belong to the partition ``value``."""
        self.replace(rows)
        self._keep_schema(value)

    def replace_partitions(self, rows: DataFrame, values: Collection[object]) -> None:
        """Overwrite the partitions in ``values`` with ``rows``, which should be cheap to recompute."""
        self._publish_staged()
        partitions = {str(value) for value in values}
        self._overwrite(rows, partitions)
        self._keep_schema(min(partitions))

    def merge(
        self, rows: DataFrame, keys: Sequence[str], outdated: DataFrame | None = None
    ) -> None:
        """Delete the existing rows that match ``outdated`` and upsert ``rows``, matching on ``keys``.

        ``keys`` must include the partition column. Key comparison is null-safe, and the merge is idempotent.
        """
        upserts = conform_to_schema(rows, self.schema).selectExpr(
            "*", "true as is_fresh", "true as is_change"
        )
        deletes = (self._no_rows() if outdated is None else outdated).selectExpr(
            *keys, "true as is_change"
        )
        upsert_counts = self._values_in(upserts)
        change_counts = upsert_counts + self._values_in(deletes)
        key_window = Window.partitionBy(
            self.partition_by,
            *(key for key in keys if key != self.partition_by),
            "task",
        )

        def apply_changes(existing: DataFrame) -> DataFrame:
            # A single shuffle both co-locates matching keys and distributes the rows for writing.
            combined = union_all([existing, upserts, deletes], fill_missing=True)
            loads = {
                value: self._load(value, count)
                for value, count in sorted(change_counts.items())
            }
            repartitioned = repartition_by_load(
                combined,
                self.partition_by,
                loads,
                keys,
                estimate_num_partitions(existing),
            )
            has_change = F.max("is_change").over(key_window)
            return repartitioned.withColumn("is_gone", has_change).filter(
                "is_fresh or is_gone is null"
            )

        self.rewrite(
            change_counts, apply_changes, is_laid_out=True, filled=upsert_counts
        )

    def rewrite(
        self,
        affected: DataFrame | Collection[str],
        change: Callable[[DataFrame], DataFrame],
        is_laid_out: bool = False,
        filled: Collection[str] = (),
    ) -> None:
        """Rewrite the ``affected`` partitions, given as rows or values, by applying ``change`` to their existing rows.

        Spark deletes a partition before moving the new files in. The new rows are therefore staged
        first, so that after a crash the next write can finish the rewrite without data loss.
        Set ``is_laid_out`` to skip the shuffle if ``change`` already range-partitions by the partition column.
        ``filled`` lists partitions known to be non-empty afterwards. If all are, the scan for emptied ones is skipped.
        """
        self._publish_staged()
        values = set(
            self._values_in(affected) if isinstance(affected, DataFrame) else affected
        )
        if any(self._stored(values)):
            self._staged.replace(
                change(
                    self.read().filter(
                        col(self.partition_by).cast("string").isin(values)
                    )
                )
            )
            self.folder.write_note("staged_partitions", sorted(values))
            self._publish_staged(is_laid_out, filled)
        elif values:
            self._overwrite(change(self._no_rows()), values, is_laid_out)

    def _load(self, value: str, num_changed_rows: int) -> float:
        """Estimate the number of tasks needed to merge into the partition ``value``."""
        stored_bytes = (self.folder / f"{self.partition_by}={value}").total_size()
        return (
            stored_bytes / STORED_BYTES_PER_TASK
            + num_changed_rows / CHANGED_ROWS_PER_TASK
        )

    def _publish_staged(
        self, is_laid_out: bool = False, filled: Collection[str] = ()
    ) -> None:
        """Publish the staged rows if they have not been fully published yet."""
        if values := self.folder.read_note("staged_partitions"):
            self._overwrite(self._staged.read(), set(values), is_laid_out, filled)
            self.folder.write_note("staged_partitions", [])

    def _overwrite(
        self,
        rows: DataFrame,
        values: set[str],
        is_laid_out: bool = False,
        filled: Collection[str] = (),
    ) -> None:
        maybe_empty = set(self._stored(values)).difference(filled)
        empty_partitions = (
            maybe_empty.difference(self._values_in(rows)) if maybe_empty else set()
        )
        if len(values) > 1 and not is_laid_out:
            # Keep the file count per partition low while still spreading large partitions across tasks.
            rows = rows.repartitionByRange(
                get_shuffle_partitions(self.folder.spark),
                self.partition_by,
                F.hash(*rows.columns),
            )
        self._writer(rows).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.folder.path)
        for value in sorted(empty_partitions):
            self._write_empty(value)

    def _keep_schema(self, value: object) -> None:
        """Write an empty partition if the table has none, so that other readers can infer the schema.

        Spark writes no files for a partitioned table when there are no rows.
        """
        if not any(self.folder.names(f"{self.partition_by}=*")):
            self._write_empty(value)

    def _write_empty(self, value: object) -> None:
        partition = self.folder / f"{self.partition_by}={value}"
        self._no_rows().drop(self.partition_by).write.mode("overwrite").parquet(
            partition.path
        )

    def _stored(self, values: set[str]) -> Iterator[str]:
        """Return the partition ``values`` that already exist in the table."""
        prefix = f"{self.partition_by}="
        values_glob = "{" + ",".join(sorted(values)) + "}"
        return (
            name.removeprefix(prefix)
            for name in self.folder.names(prefix + values_glob)
        )

    def _values_in(self, rows: DataFrame) -> Counter[str]:
        """Count ``rows`` by partition value."""
        return Counter(
            dict(rows.groupBy(col(self.partition_by).cast("string")).count().collect())
        )


class AppendTable(PartitionedTable):
    """An append-only table that writes each load to a new ``load_id`` partition.

    Spark's append mode would also commit any files left behind by an earlier append that was killed.
    """

    def __init__(self, folder: Folder, schema: str) -> None:
        super().__init__(folder, f"{schema}, load_id string", "load_id")

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` atomically, matching columns by name."""
        load_id = str(uuid.uuid4())
        self.replace_partitions(rows.withColumn("load_id", lit(load_id)), [load_id])


class CountTable(PartitionedTable):
    """A table of running ``counts``, keyed by all other columns and incremented by streaming micro-batches.

    Each row stores the last ``batch_id`` that updated it, so a replayed batch is not double-counted.
    """

    def __init__(
        self, folder: Folder, schema: str, partition_by: str, counts: Sequence[str]
    ) -> None:
        super().__init__(folder, f"{schema}, batch_id bigint", partition_by)
        self.counts = counts
        self.keys = [name for name in column_types(schema) if name not in counts]

    def add(self, increments: DataFrame, batch_id: int) -> None:
        """Add a batch's ``increments``, which must have one row per key. Batch IDs must arrive in ascending order."""
        batch = conform_to_schema(
            increments.withColumn("batch_id", lit(batch_id)), self.schema
        )
        is_replay = f"bool_or(is_stored and batch_id = {batch_id})"
        sums = [
            f"if({is_replay}, sum({name}) filter (where is_stored), sum({name})) as {name}"
            for name in self.counts
        ]

        def apply_increments(existing: DataFrame) -> DataFrame:
            combined = existing.withColumn("is_stored", lit(True)).unionByName(
                batch.withColumn("is_stored", lit(False))
            )
            return combined.groupBy(*self.keys).agg(
                *map(expr, sums), F.max("batch_id").alias("batch_id")
            )

        self.rewrite(batch, apply_increments)

    def totals(self) -> DataFrame:
        """Return the current counts for each key."""
        return self.read().drop("batch_id")


class VersionedTable:
    """A table that is replaced atomically: each write creates a version, and readers see the latest complete one.

    Older versions are retained for in-flight readers and for rollback.
    """

    _PREFIX = "version-"

    def __init__(
        self, folder: Folder, schema: str, partition_by: str | None = None
    ) -> None:
        self.folder = folder
        self.schema = schema
        self.partition_by = partition_by

    def current_version(self) -> int:
        """Return the latest complete version number, or 0 if there is none."""
        latest_first = reversed(self._numbers())
        return next(
            (
                number
                for number in latest_first
                if self._version(number).folder.read_note("complete")
            ),
            0,
        )

    def read(self) -> DataFrame:
        """Read the latest complete version."""
        return self._version(self.current_version()).read()

    def publish(self, rows: DataFrame) -> None:
        """Write ``rows`` as the next version, then mark it complete to make it visible to readers."""
        version = self._version(max(self._numbers(), default=0) + 1)
        version.replace(rows)
        version.folder.write_note("complete", True)

    def _numbers(self) -> list[int]:
        return sorted(
            int(name.removeprefix(self._PREFIX))
            for name in self.folder.names(f"{self._PREFIX}*")
        )

    def _version(self, number: int) -> Table:
        return Table(
            self.folder / f"{self._PREFIX}{number:06}", self.schema, self.partition_by
        )
