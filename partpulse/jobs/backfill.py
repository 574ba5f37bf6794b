"""Backfill the daily or weekly report tables for a range of as-of days or weeks.

Each batch overwrites its own partitions, so reruns and overlapping ranges never create duplicate rows.
An interrupted run restarted with the same range resumes, skipping the partitions that still hold its output.
Rerunning a completed backfill rewrites the whole range.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from partpulse.folders import Folder
from partpulse.operators.partitions import small_scans
from partpulse.periods import REPORT_DAYS, REPORT_WEEKS, Span
from partpulse.plans.layouts import DAY, WEEK, Grain
from partpulse.plans.reports import iter_report_batches
from partpulse.sinks.report_tables import ReportTables, new_write_id
from partpulse.sinks.scratch import resolve_output_folder
from partpulse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Half the maximum range that a single scan of the fact table supports.
WEEKS_PER_BATCH = 18
DAYS_PER_BATCH = 126


def backfill_days(
    spark: SparkSession,
    source: str,
    output: str,
    days: Span,
    batch_size: int = DAYS_PER_BATCH,
) -> list[int]:
    """Write both daily reports for every ``date_ord`` in a range, and return the completed days."""
    with small_scans(spark):
        return _backfill(
            Warehouse(spark, source),
            resolve_output_folder(spark, output),
            DAY,
            days,
            batch_size,
        )


def backfill_weeks(
    spark: SparkSession,
    source: str,
    output: str,
    weeks: Span,
    batch_size: int = WEEKS_PER_BATCH,
) -> list[int]:
    """Write both weekly reports for every ``week_ord`` in a range, and return the completed weeks.

    Both reports are computed as of the week being backfilled, regardless of the job's run date.
    """
    return _backfill(
        Warehouse(spark, source),
        resolve_output_folder(spark, output),
        WEEK,
        weeks,
        batch_size,
    )


def daily_backfill(
    spark: SparkSession, source: str, days: Span = REPORT_DAYS
) -> DataFrame:
    """Run ``backfill_days`` in a new scratch folder and return the rows of both report tables."""
    output = resolve_output_folder(spark)
    backfill_days(spark, source, output.path, days)
    return ReportTables(output, DAY).read(days)


def weekly_backfill(
    spark: SparkSession, source: str, weeks: Span = REPORT_WEEKS
) -> DataFrame:
    """Run ``backfill_weeks`` in a new scratch folder and return the rows of both report tables."""
    output = resolve_output_folder(spark)
    backfill_weeks(spark, source, output.path, weeks)
    return ReportTables(output, WEEK).read(weeks)


def _backfill(
    warehouse: Warehouse, output: Folder, grain: Grain, ordinals: Span, batch_size: int
) -> list[int]:
    calendar = warehouse.calendar
    tables = ReportTables(output, grain)
    requested = calendar.ordinals(grain.ordinal, ordinals)
    checkpoint_name = f"open_backfill_{grain.name}_{ordinals}"
    write_id = output.read_note(checkpoint_name) or new_write_id()
    output.write_note(checkpoint_name, write_id)
    committed_write_ids = tables.held()
    remaining = [
        ordinal for ordinal in requested if committed_write_ids.get(ordinal) != write_id
    ]
    for batch, reports_df in iter_report_batches(
        warehouse.facts, calendar, grain, remaining, batch_size
    ):
        tables.replace_range(reports_df, batch, write_id)
        log.info("finished %s %s of %s", grain.ordinal, batch, ordinals)
    output.write_note(checkpoint_name, None)
    return sorted(tables.held().keys() & requested)
