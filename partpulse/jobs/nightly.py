"""Nightly job: ingest newly loaded facts and add that day's two reports to the report history."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from partpulse.folders import Folder
from partpulse.functions.names import is_reportable
from partpulse.functions.times import REPORT_HOUR, utc_timestamp
from partpulse.periods import LOOKBACK_DAYS, NIGHTLY_RUN_DATES, Span, utc_today
from partpulse.plans.layouts import DAY
from partpulse.plans.reports import build_combined_reports
from partpulse.sinks.report_tables import ReportTables
from partpulse.sinks.scratch import resolve_output_folder
from partpulse.sinks.tables import Table
from partpulse.sources.schemas import FACTS, SCHEMAS
from partpulse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

INTAKE_TABLE = "nightly_facts"


class FactIntake:
    """Store of incrementally ingested reportable facts, with one folder per run.

    A folder is visible only once it is marked complete, and the latest complete folder is the high-water mark.
    """

    _PREFIX = "run-"

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    def runs(self) -> list[dt.date]:
        """Return the dates of the runs that completed ingestion, oldest first."""
        names = self.folder.names(f"{self._PREFIX}*")
        dates = (
            dt.date.fromisoformat(name.removeprefix(self._PREFIX)) for name in names
        )
        return [date for date in dates if self._folder_of(date).read_note("complete")]

    def advance(self, facts: DataFrame, run_date: dt.date) -> DataFrame:
        """Ingest the facts loaded since the last run, and return all facts visible to the run on ``run_date``."""
        runs = self.runs()
        if runs and run_date < runs[0]:
            raise ValueError(
                f"facts are kept for runs from {runs[0]} on, not for {run_date}; use a backfill"
            )
        in_lookback = col("date_key") > run_date - dt.timedelta(LOOKBACK_DAYS)
        is_visible = in_lookback & (
            col("loaded_at") < utc_timestamp(run_date, REPORT_HOUR)
        )
        if not runs or run_date > runs[-1]:
            new_facts = (
                facts.filter(col("loaded_at") >= utc_timestamp(runs[-1], REPORT_HOUR))
                if runs
                else facts
            )
            Table(self._folder_of(run_date), SCHEMAS[FACTS]).replace(
                new_facts.filter(is_visible & is_reportable())
            )
            self._folder_of(run_date).write_note("complete", True)
            runs.append(run_date)
        paths = (self._folder_of(date).path for date in runs)
        return (
            self.folder.spark.read.schema(SCHEMAS[FACTS])
            .parquet(*paths)
            .filter(is_visible)
        )

    def _folder_of(self, run_date: dt.date) -> Folder:
        return self.folder / f"{self._PREFIX}{run_date}"


def run_night(
    spark: SparkSession, source: str, output: str, run_date: dt.date | None = None
) -> ReportTables:
    """Add one day (default: today) to both daily report tables, using the facts loaded by 06:00 UTC that day.

    Run it after that cutoff. Reruns are idempotent, even after later days have been processed.
    """
    warehouse = Warehouse(spark, source)
    folder = resolve_output_folder(spark, output)
    calendar = warehouse.calendar
    run_date = run_date or utc_today()
    if dt.datetime.combine(run_date, dt.time(REPORT_HOUR), dt.UTC) > dt.datetime.now(
        dt.UTC
    ):
        raise ValueError(
            f"facts for the run of {run_date} can still be loaded until {REPORT_HOUR:02}:00 UTC"
        )
    facts = FactIntake(folder / INTAKE_TABLE).advance(warehouse.facts, run_date)
    day = Span.at(calendar.day_of(run_date))
    tables = ReportTables(folder, DAY)
    tables.replace_range(build_combined_reports(facts, calendar, DAY, day), day)
    log.info("finished the reports of %s", run_date)
    return tables


def nightly_report_append(
    spark: SparkSession, source: str, run_dates: Sequence[dt.date] = NIGHTLY_RUN_DATES
) -> DataFrame:
    """Call ``run_night`` for each run date in a new scratch folder and return the resulting report history."""
    output = resolve_output_folder(spark)
    for run_date in run_dates:
        run_night(spark, source, output.path, run_date)
    return ReportTables(output, DAY).read()
