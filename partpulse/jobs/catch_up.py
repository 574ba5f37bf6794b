"""Backfill missing days in the daily report tables, which snapshots also overwrite, and journal every day written."""

from __future__ import annotations

import logging

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit, zeroifnull

from partpulse.folders import Folder
from partpulse.functions.columns import conform_to_schema
from partpulse.jobs.backfill import DAYS_PER_BATCH
from partpulse.jobs.snapshot import rebuild_daily_reports
from partpulse.operators.partitions import small_scans
from partpulse.periods import INTERIM_DAY, REPORT_DAYS, SNAPSHOT_DAY, Span
from partpulse.plans.layouts import DAY
from partpulse.plans.reports import iter_report_batches
from partpulse.plans.rules import RULES
from partpulse.sinks.report_tables import ReportTables
from partpulse.sinks.scratch import eager_checkpoint, resolve_output_folder
from partpulse.sinks.tables import AppendTable
from partpulse.sources.calendar import Calendar
from partpulse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

JOURNAL_TABLE = "report_journal_day"

_ENTRY_SCHEMA = "run_no int, date_ord int, calendar_date date, underperforming_rows bigint, trending_rows bigint"
_WRITE_KEY = ["date_ord", "write_id"]


class Journal:
    """Audit log of the run and row counts for each day written to the daily report tables under ``output``."""

    def __init__(self, output: Folder, calendar: Calendar) -> None:
        self._calendar = calendar
        self._reports = ReportTables(output, DAY)
        self._table = AppendTable(
            output / JOURNAL_TABLE, f"{_ENTRY_SCHEMA}, write_id string"
        )

    def read(self) -> DataFrame:
        """Return all entries. ``is_current`` is true while the stored day still comes from that entry's write."""
        entries = self._table.read().join(
            self._held().withColumn("is_current", lit(True)), _WRITE_KEY, "left"
        )
        return conform_to_schema(
            entries.fillna({"is_current": False}),
            f"{_ENTRY_SCHEMA}, is_current boolean",
        )

    def next_run(self) -> int:
        """Return the highest recorded run number plus one."""
        return self._table.read().agg(zeroifnull(F.max("run_no"))).first()[0] + 1

    def record(self, run_no: int) -> None:
        """Append an entry under ``run_no`` for each day stored in both tables whose write is not yet journalled."""
        new_writes = eager_checkpoint(
            self._held().join(self._table.read(), _WRITE_KEY, "left_anti")
        )
        if new_writes.isEmpty():
            return
        days = Span(*new_writes.agg(F.min("date_ord"), F.max("date_ord")).first())
        count_exprs = [
            count_if(rule.applies).alias(f"{rule.report}_rows") for rule in RULES
        ]
        row_counts = new_writes.join(
            self._reports.read(days).groupBy("date_ord").agg(*count_exprs),
            "date_ord",
            "left",
        ).fillna(0)
        entries = row_counts.join(
            self._calendar.frame.select("date_ord", "calendar_date"), "date_ord"
        )
        self._table.append(entries.withColumn("run_no", lit(run_no)))

    def _held(self) -> DataFrame:
        write_id_by_day = self._reports.held()
        columns = pa.array(write_id_by_day.keys(), pa.int32()), pa.array(
            write_id_by_day.values(), pa.string()
        )
        return self._table.folder.spark.createDataFrame(
            pa.table(columns, names=_WRITE_KEY)
        )


def catch_up_days(
    spark: SparkSession,
    source: str,
    output: str,
    days: Span,
    batch_size: int = DAYS_PER_BATCH,
) -> list[int]:
    """Write the daily reports for the days in a range that are missing from the tables, and return those days.

    Each batch is journalled and logged as soon as it is written to both tables. Days that a snapshot, another job
    or an interrupted run wrote without an entry are journalled first, as a separate run.
    """
    warehouse = Warehouse(spark, source)
    folder = resolve_output_folder(spark, output)
    calendar = warehouse.calendar
    tables = ReportTables(folder, DAY)
    journal = Journal(folder, calendar)
    journal.record(journal.next_run())
    run_no = journal.next_run()
    missing_days = sorted(calendar.ordinals("date_ord", days) - tables.held().keys())
    for batch, reports in iter_report_batches(
        warehouse.facts, calendar, DAY, missing_days, batch_size
    ):
        with small_scans(spark):
            tables.replace_range(reports, batch)
        journal.record(run_no)
        log.info("finished date_ord %s of %s", batch, days)
    return missing_days


def daily_history_catch_up(
    spark: SparkSession,
    source: str,
    days: Span = REPORT_DAYS,
    snapshot_day: int = SNAPSHOT_DAY,
    interim_day: int = INTERIM_DAY,
) -> DataFrame:
    """Build a history in a new scratch folder, overwrite it with a snapshot, restore it, and return the journal.

    The first ``catch_up_days`` run backfills the days before ``snapshot_day``. After the snapshot, one run catches
    up to ``interim_day`` and another to the end of the range.
    """
    output = resolve_output_folder(spark)
    calendar = Warehouse(spark, source).calendar
    catch_up_days(spark, source, output.path, Span(days.first, snapshot_day - 1))
    for run_date in calendar.dates("date_ord", Span.at(snapshot_day)):
        rebuild_daily_reports(spark, source, output.path, run_date)
    for last_day in (interim_day, days.last):
        catch_up_days(spark, source, output.path, Span(days.first, last_day))
    return Journal(output, calendar).read()
