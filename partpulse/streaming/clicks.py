"""Incremental counts over the click stream. The only streaming state is the click IDs used for deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, window

from partpulse.functions.names import is_reportable
from partpulse.functions.times import utc_date
from partpulse.sinks.scratch import resolve_output_folder
from partpulse.sinks.tables import CountTable, PartitionedTable
from partpulse.sources.click_log import count_daily_clicks, is_too_late
from partpulse.sources.schemas import CLICK_LOG, DAILY_CLICKS_SCHEMA, SCHEMAS
from partpulse.sources.warehouse import Warehouse
from partpulse.streaming.runner import FILES_PER_BATCH, run_stream

DAILY_FACTS_TABLE = "streamed_facts"
LATE_CLICKS_TABLE = "late_clicks"
SLIDING_CLICKS_TABLE = "mfr_sliding_clicks"

SLIDING_CLICKS_SCHEMA = "window_start timestamp, window_end timestamp, mfr_name string, clicks bigint, anonymous_clicks bigint"


def deduplicate_click_stream(click_log: DataFrame) -> DataFrame:
    """Deduplicate the stream by ``click_id``, regardless of how far apart the duplicates arrive."""
    return click_log.dropDuplicates(["click_id"])


def stream_click_rollup(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Aggregate the click stream into daily facts, routing clicks more than 48 hours late to a separate table.

    Lateness is based on ``clicked_at`` and ``received_at`` rather than a watermark, so it is independent of batching.
    """
    folder = resolve_output_folder(spark, output)
    facts = CountTable(
        folder / DAILY_FACTS_TABLE, DAILY_CLICKS_SCHEMA, "date_key", counts=["clicks"]
    )
    late_clicks = PartitionedTable(
        folder / LATE_CLICKS_TABLE, f"{SCHEMAS[CLICK_LOG]}, batch_id bigint", "batch_id"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        facts.add(
            count_daily_clicks(
                batch.filter(~is_too_late()).withColumn(
                    "date_key", utc_date("clicked_at")
                )
            ),
            batch_id,
        )
        late_clicks.replace_partitions(
            batch.filter(is_too_late()).withColumn("batch_id", lit(batch_id)),
            [batch_id],
        )

    clicks = deduplicate_click_stream(
        Warehouse(spark, source).stream(CLICK_LOG, files_per_batch)
    )
    run_stream(clicks, folder / "_click_rollup", process_batch, poll_seconds)
    return facts.totals()


def stream_mfr_sliding_clicks(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Count clicks per manufacturer in 24-hour windows that slide every six hours, aligned to 00:00 UTC."""
    folder = resolve_output_folder(spark, output)
    schema = f"{SLIDING_CLICKS_SCHEMA}, starts_on date"
    count_columns = ["clicks", "anonymous_clicks"]
    table = CountTable(
        folder / SLIDING_CLICKS_TABLE, schema, "starts_on", count_columns
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        increments = (
            batch.groupBy(window("clicked_at", "24 hours", "6 hours"), "mfr_name")
            .agg(
                count("*").alias("clicks"),
                count_if(col("visitor_id").isNull()).alias("anonymous_clicks"),
            )
            .withColumns(
                {"window_start": col("window.start"), "window_end": col("window.end")}
            )
            .withColumn("starts_on", utc_date("window_start"))
        )
        table.add(increments, batch_id)

    click_log = (
        Warehouse(spark, source)
        .stream(CLICK_LOG, files_per_batch)
        .filter(is_reportable())
    )
    clicks = deduplicate_click_stream(
        click_log.select("click_id", "clicked_at", "mfr_name", "visitor_id")
    )
    run_stream(clicks, folder / "_mfr_sliding_clicks", process_batch, poll_seconds)
    return table.totals().drop("starts_on")
