"""Repartition rows by key, with a partition count based on the input size.

Facts take a few bytes each on disk, so one scan task reads millions. Because they are stored by date, map-side
aggregation barely reduces them and holds a row for every product the task reads. Repartitioning first leaves each
task only its own share of the products to aggregate.

A task that writes to more than 200 shuffle partitions buffers all its output, so input splits must be small too:
evaluate the result of ``spread_out`` under ``small_scans``, or pass it through ``checkpoint_with_small_scans``.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit
from pyspark.sql.types import ArrayType

from partpulse.folders import Folder
from partpulse.session import get_shuffle_partitions
from partpulse.sinks.scratch import eager_checkpoint
from partpulse.sources.schemas import PAIR_KEYS

# Well-compressed Parquet holds up to a million facts in this many bytes.
STORED_BYTES_PER_TASK = 2**22
# In a shuffle buffer, facts take about twenty times their on-disk size.
SCANNED_BYTES_PER_TASK = 2**24
MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
# Exceeded only if the session's shuffle partition setting is higher.
MAX_PARTITIONS = 2**14
_FILE_SAMPLE_SIZE = 100


def spread_out(
    rows: DataFrame, keys: Sequence[str] = PAIR_KEYS, width: int | None = None
) -> DataFrame:
    """Repartition ``rows`` so that no grouping or window within ``keys`` needs another shuffle.

    ``width`` defaults to ``estimate_num_partitions`` and is fixed, because AQE cannot predict later row fan-out.
    The keys are reversed so that Spark elides this shuffle after an identical one, but not after an aggregation.
    """
    return rows.repartition(width or estimate_num_partitions(rows), *reversed(keys))


def repartition_by_load(
    rows: DataFrame,
    column: str,
    loads: Mapping[str, float],
    keys: Sequence[str],
    max_partitions: int,
) -> DataFrame:
    """Partition ``rows`` into balanced ranges of ``column``, without the sampling pass of ``repartitionByRange``.

    ``loads`` maps every value of ``column``, as a string, to the number of tasks its rows would fill. Values with few
    rows share a task, and one with many is split by the hash of ``keys``. Adds the column ``task``; a grouping or
    window that includes it needs no further shuffle.
    """
    total_load = sum(loads.values())
    num_tasks = min(math.ceil(total_load), max_partitions)
    bounds = lit(
        [
            num_tasks * running_load / total_load
            for running_load in accumulate(loads.values(), initial=0)
        ]
    )
    values = lit(list(loads)).cast(ArrayType(rows.schema[column].dataType))
    position = array_position(values, col(column)).cast("int")
    start = bounds[position - 1]
    end = bounds[position]
    fraction = F.hash(*keys) / 2**32 + 0.5
    return rows.withColumn(
        "task", (start + (end - start) * fraction).cast("int")
    ).repartitionById(num_tasks, "task")


def estimate_num_partitions(rows: DataFrame, weight: int = 1) -> int:
    """Return the multiple of ``get_shuffle_partitions`` that targets ``STORED_BYTES_PER_TASK`` of input per task.

    ``weight`` multiplies the input size, for workloads that hold more rows in memory than usual.
    """
    min_partitions = get_shuffle_partitions(rows.sparkSession)
    num_tasks = weight * _estimate_input_bytes(rows) // STORED_BYTES_PER_TASK
    return min_partitions * max(
        min(num_tasks // min_partitions + 1, MAX_PARTITIONS // min_partitions), 1
    )


@contextmanager
def small_scans(spark: SparkSession, weight: int = 1) -> Iterator[None]:
    """Temporarily cap input splits at ``SCANNED_BYTES_PER_TASK``, or at the session's setting if that is lower.

    ``weight`` multiplies the input size, as in ``estimate_num_partitions``.
    """
    original = spark.conf.get(MAX_PARTITION_BYTES_CONF, None)
    spark.conf.set(
        MAX_PARTITION_BYTES_CONF,
        min(
            SCANNED_BYTES_PER_TASK // weight,
            _parse_byte_size(spark.conf.get(MAX_PARTITION_BYTES_CONF)),
        ),
    )
    try:
        yield
    finally:
        if original is None:
            spark.conf.unset(MAX_PARTITION_BYTES_CONF)
        else:
            spark.conf.set(MAX_PARTITION_BYTES_CONF, original)


def checkpoint_with_small_scans(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` under ``small_scans``, unless all its input files fit in one such split.

    Spark plans input splits only when a query runs, so the cap would not apply to a DataFrame returned unevaluated.
    """
    if _estimate_input_bytes(rows) <= SCANNED_BYTES_PER_TASK:
        return rows
    with small_scans(rows.sparkSession):
        return eager_checkpoint(rows)


def _estimate_input_bytes(rows: DataFrame) -> int:
    files = sorted(rows.inputFiles())
    sampled_files = files[:: len(files) // _FILE_SAMPLE_SIZE + 1]
    sampled_bytes = sum(
        Folder(rows.sparkSession, unquote(file)).file_size() for file in sampled_files
    )
    return sampled_bytes * len(files) // max(len(sampled_files), 1)


def _parse_byte_size(setting: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", setting.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
