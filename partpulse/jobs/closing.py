"""Weekly close: consolidate all click sources into one fact table and publish both weekly reports from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trunc

from partpulse.folders import Folder
from partpulse.functions.columns import conform_to_schema, union_all
from partpulse.jobs.fact_tables import (
    CORRECTION_SCAN_WEIGHT,
    apply_corrections,
    fact_export_load,
)
from partpulse.operators.partitions import small_scans
from partpulse.periods import CLOSING_WEEK, Span
from partpulse.plans.layouts import WEEK
from partpulse.plans.reports import build_combined_reports
from partpulse.plans.rules import RULES, required_week_offsets
from partpulse.sinks.report_tables import ReportTables
from partpulse.sinks.scratch import resolve_output_folder
from partpulse.sinks.tables import VersionedTable
from partpulse.sources import exports
from partpulse.sources.click_log import count_daily_clicks, deduplicate_clicks
from partpulse.sources.schemas import CLICK_LOG, DAILY_CLICKS_SCHEMA
from partpulse.sources.warehouse import Warehouse

CLOSED_FACTS_TABLE = "closed_facts"


def weekly_close(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    week: int = CLOSING_WEEK,
) -> DataFrame:
    """Union corrected facts, shop exports and click log counts, and write one week's reports from the result.

    Corrections apply to the stored facts only. Bad export lines and invalid corrections are quarantined. Each run
    publishes a full new version of the closed facts, so no source is double-counted. Other stored weeks are preserved.
    """
    warehouse = Warehouse(spark, source)
    folder = resolve_output_folder(spark, output)
    as_of = Span.at(week)
    facts_by_origin = {
        "facts": apply_corrections(warehouse, folder),
        "exports": fact_export_load(spark, source, folder.path).filter(
            col("status") == exports.STATUS_OK
        ),
        "click_log": count_daily_clicks(deduplicate_clicks(warehouse.read(CLICK_LOG))),
    }
    all_facts = union_all(
        conform_to_schema(df, DAILY_CLICKS_SCHEMA).withColumn("origin", lit(origin))
        for origin, df in facts_by_origin.items()
    )
    closed_table = closed_facts_table(folder)
    with small_scans(spark, CORRECTION_SCAN_WEIGHT):
        closed_table.publish(all_facts.withColumn("month", trunc("date_key", "month")))

    months = {
        date.replace(day=1)
        for date in warehouse.calendar.dates(
            "week_ord", as_of.reaching(required_week_offsets(RULES))
        )
    }
    lookback_facts = closed_table.read().filter(col("month").isin(months))
    tables = ReportTables(folder, WEEK)
    tables.replace_range(
        build_combined_reports(lookback_facts, warehouse.calendar, WEEK, as_of), as_of
    )
    return tables.read(as_of)


def closed_facts_table(output: Folder) -> VersionedTable:
    """Return the table ``weekly_close`` maintains in ``output``, with each row's ``origin``. Use it for all reads."""
    return VersionedTable(
        output / CLOSED_FACTS_TABLE,
        f"{DAILY_CLICKS_SCHEMA}, origin string, month date",
        "month",
    )
