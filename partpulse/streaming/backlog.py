"""A durable buffer for streaming updates that are published in bulk."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from partpulse.folders import Folder
from partpulse.functions.columns import column_types
from partpulse.sinks.scratch import eager_checkpoint
from partpulse.sinks.tables import PartitionedTable

# The last published batch ID is stored in two metadata files, because an interrupted write can leave one empty.
_METADATA_NAMES = ("published", "published_copy")


class Backlog:
    """A buffer of update batches, each unique on ``keys``. The latest batch takes precedence for each key."""

    def __init__(self, folder: Folder, schema: str, keys: Sequence[str]) -> None:
        self.folder = folder
        self.keys = keys
        self.values = [name for name in column_types(schema) if name not in keys]
        self._batches = PartitionedTable(
            folder / "batches", f"{schema}, batch_id bigint", "batch_id"
        )

    def add(self, updates: DataFrame, batch_id: int) -> None:
        """Write one batch without reading the others. Batches arrive in ascending order and may be replayed."""
        self._batches.replace_partitions(
            updates.withColumn("batch_id", lit(batch_id)), [batch_id]
        )

    def read(self) -> DataFrame:
        """Return the pending updates with their ``batch_id``."""
        recorded_ids = (self.folder.read_note(name) for name in _METADATA_NAMES)
        last_published_id = max(
            (batch_id for batch_id in recorded_ids if batch_id is not None), default=-1
        )
        return self._batches.read().filter(col("batch_id") > last_published_id)

    def drain(self, publish: Callable[[DataFrame], None]) -> None:
        """Pass the latest pending update per key, if any, to ``publish`` and clear the backlog.

        Delivery is at-least-once: ``publish`` may receive the same updates again after a restart.
        """
        pending = self.read()
        (last_batch_id,) = pending.agg(F.max("batch_id")).first()
        if last_batch_id is None:
            return
        latest_values = (max_by(name, "batch_id").alias(name) for name in self.values)
        publish(eager_checkpoint(pending.groupBy(*self.keys).agg(*latest_values)))
        for name in _METADATA_NAMES:
            self.folder.write_note(name, last_batch_id)
        self._batches.clear()
