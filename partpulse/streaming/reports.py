"""Incrementally update the weekly reports from a stream of fact rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from partpulse.functions.columns import conform_to_schema, fits_schema
from partpulse.functions.names import has_pair
from partpulse.operators import series
from partpulse.periods import HALF_YEAR, REPORT_WEEK, Span
from partpulse.plans.layouts import (
    WIDE_TYPES,
    WEEK,
    combined_schema,
    to_combined_schema,
)
from partpulse.plans.reports import weekly_reports_from_series
from partpulse.plans.rules import explode_rules
from partpulse.sinks.report_tables import ReportTables
from partpulse.sinks.scratch import eager_checkpoint, resolve_output_folder
from partpulse.sinks.tables import PartitionedTable
from partpulse.sources.schemas import FACTS, PAIR_KEYS
from partpulse.sources.warehouse import Warehouse
from partpulse.streaming.backlog import Backlog
from partpulse.streaming.runner import FILES_PER_BATCH, run_stream

OVERSIZED_TABLE = "oversized_report_rows"
STORED_ROWS_PER_UPDATE = 4


def stream_weekly_reports(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    week: int = REPORT_WEEK,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Incrementally update both reports for one week from a stream of facts, however late they arrive.

    The state is one weekly series per pair. Each micro-batch re-evaluates only the pairs it contains, and inserts,
    updates or deletes their rows. Rows that overflow the report's column types are held in a side table, since
    later facts may remove them. The run fails if any remain when the stream catches up.

    Publishing rewrites the whole week, so while more files are queued, small batches are buffered in a backlog until
    there is one update per ``STORED_ROWS_PER_UPDATE`` stored rows. The backlog is flushed when the stream catches up.
    """
    warehouse = Warehouse(spark, source)
    folder = resolve_output_folder(spark, output)
    calendar = warehouse.calendar
    weeks = HALF_YEAR.shift(week)
    as_of = Span.at(week)
    tables = ReportTables(folder, WEEK)
    oversized = PartitionedTable(
        folder / OVERSIZED_TABLE, combined_schema(WEEK, WIDE_TYPES), "week_ord"
    )
    facts = calendar.within(
        warehouse.stream(FACTS, files_per_batch).filter(has_pair()), weeks
    )
    updates = series.collect(facts, weeks)
    state_folder = folder / f"_weekly_reports_{week}"
    backlog = Backlog(state_folder / "backlog", updates.schema.toDDL(), PAIR_KEYS)

    def publish(changed_series: DataFrame) -> None:
        reports = weekly_reports_from_series(
            series.as_of_week(changed_series, weeks, week)
        )
        report_rows = eager_checkpoint(
            conform_to_schema(
                to_combined_schema(reports, calendar, WEEK, as_of), oversized.schema
            )
        )
        stale_keys = changed_series.select(
            explode_rules(), lit(week).alias("week_ord"), *PAIR_KEYS
        )
        is_publishable = fits_schema(combined_schema(WEEK))
        tables.merge(report_rows.filter(is_publishable), stale_keys)
        oversized.merge(
            report_rows.filter(~is_publishable), ["report", *tables.keys], stale_keys
        )

    def process_batch(changed_series: DataFrame, batch_id: int) -> None:
        pending_count = backlog.read().count()
        should_publish = (
            pending_count + changed_series.count()
        ) * STORED_ROWS_PER_UPDATE >= tables.read(as_of).count()
        if should_publish and not pending_count:
            publish(changed_series)
            return
        backlog.add(changed_series, batch_id)
        if should_publish:
            backlog.drain(publish)

    def flush_and_check_overflow() -> None:
        backlog.drain(publish)
        if oversized_row := oversized.read().filter(as_of.holds("week_ord")).first():
            raise OverflowError(
                f"overflow: {oversized_row} does not fit the report's columns; see {oversized.folder.path}"
            )

    run_stream(
        updates, state_folder, process_batch, poll_seconds, flush_and_check_overflow
    )
    return tables.read(as_of)
