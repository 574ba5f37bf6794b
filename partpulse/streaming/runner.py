"""Run a streaming query that writes to tables and can be stopped and resumed at any time.

Spark checkpoints the stream's offsets and state, and replays an interrupted micro-batch on restart.
All batch handlers in this package are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable
from time import sleep

from pyspark.sql import DataFrame

from partpulse.folders import Folder
from partpulse.session import is_local, get_shuffle_partitions, temporary_defaults
from partpulse.sinks.tables import Table

FILES_PER_BATCH = 1_000

# These streams have no watermark, so their state is never evicted and must be kept off-heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_stream(
    updates: DataFrame,
    state_folder: Folder,
    process_batch: Callable[[DataFrame, int], None],
    poll_seconds: int | None = None,
    on_caught_up: Callable[[], None] | None = None,
) -> None:
    """Call ``process_batch(batch, batch_id)`` with the new and updated rows of each micro-batch.

    Progress is checkpointed in ``state_folder``. With ``poll_seconds`` the stream runs indefinitely; otherwise
    this returns once all available data is processed. ``on_caught_up`` is called each time all available data
    has been processed, and can stop the stream by raising an exception.
    """
    if on_caught_up is None:
        return _run_query(updates, state_folder, process_batch, poll_seconds)
    # A processingTime trigger cannot tell when it has caught up, so run one availableNow query per poll.
    while True:
        _run_query(updates, state_folder, process_batch, None)
        on_caught_up()
        if not poll_seconds:
            return None
        sleep(poll_seconds)


def _run_query(
    updates: DataFrame,
    state_folder: Folder,
    process_batch: Callable[[DataFrame, int], None],
    poll_seconds: int | None,
) -> None:
    spark = state_folder.spark
    staging_table = Table(state_folder / "batch", updates.schema.toDDL())

    def stage_and_process(batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch so it is computed once and can be read in the main session, where AQE is enabled.
        staging_table.replace(batch)
        process_batch(staging_table.read(), batch_id)

    trigger = (
        {"processingTime": f"{poll_seconds} seconds"}
        if poll_seconds
        else {"availableNow": True}
    )
    writer = (
        updates.writeStream.outputMode("update")
        .trigger(**trigger)
        .foreachBatch(stage_and_process)
    )
    defaults = (
        {"spark.sql.shuffle.partitions": get_shuffle_partitions(spark)}
        if is_local(spark)
        else _ROCKSDB_STATE_SETTINGS
    )
    with temporary_defaults(spark, defaults):
        query = writer.option(
            "checkpointLocation", (state_folder / "checkpoint").path
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
