"""Rebuild both daily report tables for one run date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from partpulse.folders import Folder
from partpulse.models.traffic import filter_human_clicks
from partpulse.periods import CLICK_LOG_REPORT_DATE, REPORT_DATE, Span, utc_today
from partpulse.plans.layouts import DAY
from partpulse.plans.reports import build_combined_reports
from partpulse.sinks.report_tables import ReportTables
from partpulse.sinks.scratch import resolve_output_folder
from partpulse.sinks.tables import Table
from partpulse.sources.calendar import Calendar
from partpulse.sources.click_log import (
    count_daily_clicks,
    deduplicate_clicks,
    merge_click_facts,
)
from partpulse.sources.schemas import CLICK_LOG, DAILY_CLICKS_SCHEMA
from partpulse.sources.warehouse import Warehouse

CLICK_FACTS_TABLE = "click_log_facts"


def rebuild_daily_reports(
    spark: SparkSession, source: str, output: str, run_date: dt.date | None = None
) -> ReportTables:
    """Overwrite both daily report tables with the reports for one date (default: today in UTC).

    All existing rows are deleted. A date missing from the calendar leaves the tables empty.
    """
    warehouse = Warehouse(spark, source)
    return _replace_reports(
        warehouse.facts,
        warehouse.calendar,
        resolve_output_folder(spark, output),
        run_date,
    )


def rebuild_with_click_log(
    spark: SparkSession,
    source: str,
    output: str,
    run_date: dt.date | None = None,
    people_only: bool = False,
) -> ReportTables:
    """Aggregate the click log into daily facts, then overwrite both daily report tables (default: today in UTC).

    The log contains every click missing from the fact table. Its counts go to a separate table that each run
    overwrites, so reruns never double-count them. All clicks are included unless ``people_only`` is set, which
    excludes visitors that ``automated_traffic_scoring`` classifies as automated.
    """
    warehouse = Warehouse(spark, source)
    folder = resolve_output_folder(spark, output)
    click_facts = Table(folder / CLICK_FACTS_TABLE, DAILY_CLICKS_SCHEMA)
    click_log = warehouse.read(CLICK_LOG)
    click_facts.replace(
        count_daily_clicks(
            filter_human_clicks(click_log)
            if people_only
            else deduplicate_clicks(click_log)
        )
    )
    facts = merge_click_facts(warehouse.facts, click_facts.read())
    return _replace_reports(facts, warehouse.calendar, folder, run_date)


def daily_snapshot(
    spark: SparkSession, source: str, run_date: dt.date = REPORT_DATE
) -> DataFrame:
    """Run ``rebuild_daily_reports`` in a new scratch folder and return the rows of both tables."""
    return rebuild_daily_reports(
        spark, source, resolve_output_folder(spark).path, run_date
    ).read()


def click_log_to_reports(
    spark: SparkSession, source: str, run_date: dt.date = CLICK_LOG_REPORT_DATE
) -> DataFrame:
    """Run ``rebuild_with_click_log`` in a new scratch folder and return the rows of both tables."""
    return rebuild_with_click_log(
        spark, source, resolve_output_folder(spark).path, run_date
    ).read()


def _replace_reports(
    facts: DataFrame, calendar: Calendar, output: Folder, run_date: dt.date | None
) -> ReportTables:
    day = calendar.day_of(run_date or utc_today())
    tables = ReportTables(output, DAY)
    tables.reset_to(build_combined_reports(facts, calendar, DAY, Span.at(day)), day)
    return tables
