"""Restate stored reports to reflect corrected facts.

Only corrected pairs are recomputed. Changes go to a write-ahead journal before they are applied, so an
interrupted run is completed by the next one and the previously published rows remain available for audit.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, first, struct, when

from partpulse.folders import Folder
from partpulse.functions.columns import conform_to_schema, union_all
from partpulse.functions.names import has_pair
from partpulse.jobs.backfill import backfill_days, backfill_weeks
from partpulse.operators.joins import narrow_to
from partpulse.operators.partitions import (
    small_scans,
    spread_out,
    estimate_num_partitions,
)
from partpulse.periods import HALF_YEAR, LOOKBACK_DAYS, REPORT_DAYS, REPORT_WEEKS, Span
from partpulse.plans.layouts import DAY, WEEK, Grain, combined_schema
from partpulse.plans.reports import build_combined_reports
from partpulse.sinks.report_tables import ReportTables
from partpulse.sinks.scratch import eager_checkpoint, resolve_output_folder
from partpulse.sinks.tables import VersionedTable
from partpulse.sources.corrections import merge_corrections, get_latest_corrections
from partpulse.sources.schemas import CORRECTIONS, PAIR_KEYS, PART_FIRST_KEYS
from partpulse.sources.warehouse import Warehouse

# The window in which a correction can affect a report, as offsets from the report's ordinal.
_LOOKBACK_BY_GRAIN = {DAY: Span(-LOOKBACK_DAYS, -1), WEEK: HALF_YEAR}


def restate_daily_reports(
    spark: SparkSession, source: str, output: str, days: Span
) -> DataFrame:
    """Insert, update and delete the stored daily report rows affected by corrections, and return the changes."""
    return _restate(
        Warehouse(spark, source), resolve_output_folder(spark, output), DAY, days
    )


def restate_weekly_reports(
    spark: SparkSession, source: str, output: str, weeks: Span
) -> DataFrame:
    """Insert, update and delete the stored weekly report rows affected by corrections, and return the changes."""
    return _restate(
        Warehouse(spark, source), resolve_output_folder(spark, output), WEEK, weeks
    )


def daily_report_restatement(
    spark: SparkSession, source: str, days: Span = REPORT_DAYS
) -> DataFrame:
    """Return the rows that ``restate_daily_reports`` changes in a new backfill of the uncorrected facts."""
    output = resolve_output_folder(spark).path
    backfill_days(spark, source, output, days)
    return restate_daily_reports(spark, source, output, days)


def weekly_report_restatement(
    spark: SparkSession, source: str, weeks: Span = REPORT_WEEKS
) -> DataFrame:
    """Return the rows that ``restate_weekly_reports`` changes in a new backfill of the uncorrected facts."""
    output = resolve_output_folder(spark).path
    backfill_weeks(spark, source, output, weeks)
    return restate_weekly_reports(spark, source, output, weeks)


def _restate(
    warehouse: Warehouse, output: Folder, grain: Grain, as_of: Span
) -> DataFrame:
    tables = ReportTables(output, grain)
    row_type = f"struct<{combined_schema(grain)}>"
    journal = VersionedTable(
        output / f"report_changes_{grain.name}",
        f"report string, {grain.ordinal} int, mfr_name string, part_number string, old {row_type}, new {row_type}",
    )
    recovered_changes = _apply_changes(journal, tables)
    with small_scans(warehouse.spark):
        journal.publish(_compute_changes(warehouse, tables, as_of))
    return _summarize_changes(
        recovered_changes.unionByName(_apply_changes(journal, tables))
    )


def _compute_changes(
    warehouse: Warehouse, tables: ReportTables, as_of: Span
) -> DataFrame:
    calendar = warehouse.calendar
    grain = tables.grain
    keys = [*PART_FIRST_KEYS, "report", tables.grain.ordinal]
    corrections = warehouse.read(CORRECTIONS).filter(has_pair())
    latest_corrections = eager_checkpoint(
        get_latest_corrections(
            calendar.within(
                corrections, as_of.reaching(_LOOKBACK_BY_GRAIN[grain]), grain.ordinal
            )
        )
    )
    corrected_pairs = latest_corrections.select(*PAIR_KEYS).distinct()
    # Co-partition all inputs so each pair is corrected, evaluated and compared in one task, after a single shuffle.
    partition_by_pair = partial(
        spread_out, width=estimate_num_partitions(warehouse.facts)
    )
    facts = merge_corrections(
        partition_by_pair(narrow_to(warehouse.facts, corrected_pairs)),
        partition_by_pair(latest_corrections),
    )
    recomputed = conform_to_schema(
        build_combined_reports(facts, calendar, grain, as_of), combined_schema(grain)
    )
    old_df = partition_by_pair(narrow_to(tables.read(as_of), corrected_pairs)).select(
        *keys, struct("*").alias("old")
    )
    new_df = recomputed.select(*keys, struct("*").alias("new"))
    agg_exprs = (first(side, ignorenulls=True).alias(side) for side in ("old", "new"))
    comparison_df = (
        union_all([old_df, new_df], fill_missing=True).groupBy(*keys).agg(*agg_exprs)
    )
    return comparison_df.filter("not old <=> new").join(
        corrected_pairs, list(PART_FIRST_KEYS), "left_semi"
    )


def _apply_changes(journal: VersionedTable, tables: ReportTables) -> DataFrame:
    """Apply and return the changes in the latest journal version; return no rows if it is already fully applied."""
    version = journal.current_version()
    changes = journal.read()
    if version == (journal.folder.read_note("applied_version") or 0):
        return changes.limit(0)
    deleted_keys = eager_checkpoint(
        changes.filter("new.report is null").select("report", *tables.keys)
    )
    tables.merge(
        changes.filter("new is not null").select("new.*"), outdated=deleted_keys
    )
    journal.folder.write_note("applied_version", version)
    return changes


def _summarize_changes(changes: DataFrame) -> DataFrame:
    def coalesce_metric(side: str, *field_names: str) -> Column:
        return coalesce(
            *(col(side)[name].cast("decimal(20,4)") for name in field_names)
        )

    recent_fields = ("recent_mean_clicks_per_week", "clicks_this_week")
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .otherwise("changed")
    )
    summary_columns = {
        "change": change_type,
        "old_mean": coalesce_metric("old", "historic_mean"),
        "new_mean": coalesce_metric("new", "historic_mean"),
        "old_recent": coalesce_metric("old", *recent_fields),
        "new_recent": coalesce_metric("new", *recent_fields),
    }
    return changes.withColumns(summary_columns).drop("old", "new")
