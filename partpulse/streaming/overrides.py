"""Maintain a table of current overrides from a stream of corrections that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trunc, when, zeroifnull

from partpulse.operators.joins import join_null_safe, narrow_to
from partpulse.sinks.scratch import resolve_output_folder
from partpulse.sinks.tables import PartitionedTable
from partpulse.sources.corrections import UPSERT, is_valid, get_latest_corrections
from partpulse.sources.schemas import CORRECTIONS, DAY_PAIR_KEYS, SCHEMAS
from partpulse.sources.warehouse import Warehouse
from partpulse.streaming.runner import FILES_PER_BATCH, run_stream

OVERRIDES_TABLE = "fact_overrides"
QUARANTINE_TABLE = "quarantined_streamed_corrections"


def stream_corrections_upsert(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert the latest correction per day and pair, and return each one's delta against the facts.

    The table is the only state. Deletes are kept as tombstones, so a late-arriving older upsert cannot restore a key.
    """
    warehouse = Warehouse(spark, source)
    folder = resolve_output_folder(spark, output)
    overrides = PartitionedTable(
        folder / OVERRIDES_TABLE, f"{SCHEMAS[CORRECTIONS]}, week date", "week"
    )
    quarantine = PartitionedTable(
        folder / QUARANTINE_TABLE,
        f"{SCHEMAS[CORRECTIONS]}, batch_id bigint",
        "batch_id",
    )
    week = trunc("date_key", "week")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        quarantine.replace_partitions(
            batch.filter(~is_valid()).withColumn("batch_id", lit(batch_id)), [batch_id]
        )
        valid = batch.filter(is_valid()).withColumn("week", week)
        overrides.rewrite(
            valid,
            lambda existing: get_latest_corrections(
                existing.unionByName(valid)
            ).withColumn("week", week),
        )

    run_stream(
        warehouse.stream(CORRECTIONS, files_per_batch),
        folder / "_corrections_upsert",
        process_batch,
        poll_seconds,
    )
    return compute_override_deltas(overrides.read(), warehouse.facts)


def prefilter_overridden_facts(overrides: DataFrame, facts: DataFrame) -> DataFrame:
    """Prefilter ``facts`` to the keys in ``overrides``, allowing a few false positives.

    Only the affected dates are scanned, and the facts are not shuffled.
    """
    days = [day for (day,) in overrides.select("date_key").distinct().collect()]
    return narrow_to(
        facts.filter(col("date_key").isin(days)), overrides.select(*DAY_PAIR_KEYS)
    )


def compute_override_deltas(overrides: DataFrame, facts: DataFrame) -> DataFrame:
    """Return each override with its old click count from ``facts``, its new count and the difference."""
    old_counts = (
        prefilter_overridden_facts(overrides, facts)
        .groupBy(*DAY_PAIR_KEYS)
        .agg(F.sum("clicks").alias("old_clicks"))
    )
    new_clicks = when(col("op") == UPSERT, col("clicks"))
    return join_null_safe(overrides, old_counts, DAY_PAIR_KEYS, "left").select(
        *DAY_PAIR_KEYS,
        "correction_id",
        "op",
        "old_clicks",
        new_clicks.alias("new_clicks"),
        (zeroifnull(new_clicks) - zeroifnull("old_clicks")).alias("click_change"),
    )
