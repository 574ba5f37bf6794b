"""Materialize intermediate results in the cluster's shared checkpoint folder so that they survive executor loss."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from partpulse.folders import Folder
from partpulse.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """Return the session's checkpoint folder.

    It must be configured except in local mode, which falls back to a temporary folder deleted on process exit.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if path is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="partpulse-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        path = temp_dir.name
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return Folder(spark, path)


def resolve_output_folder(spark: SparkSession, output: str | None = None) -> Folder:
    """Return the ``output`` folder, defaulting to a new checkpoint subfolder for callers that only need the rows."""
    return (
        Folder(spark, str(output))
        if output
        else get_checkpoint_folder(spark) / f"output-{uuid.uuid4().hex}"
    )


def eager_checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` immediately and truncate its lineage."""
    get_checkpoint_folder(frame.sparkSession)
    return frame.checkpoint()


def written(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` like ``eager_checkpoint``, but as Parquet, so join planning has accurate size stats."""
    return _stored_in(resolve_output_folder(frame.sparkSession), frame)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer like ``written`` whose tables are deleted on exit. Checkpoint any result needed later."""
    with get_checkpoint_folder(spark).temporary_subfolder() as folder:
        yield lambda frame: _stored_in(folder / uuid.uuid4().hex, frame)


def _stored_in(folder: Folder, frame: DataFrame) -> DataFrame:
    frame.write.parquet(folder.path)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder.path)
