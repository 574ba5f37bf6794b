"""Roll up the fact table to the grain that future reports need, and archive the detail rows.

Daily reports need daily grain for the last four weeks only. All reports aggregate older facts by calendar week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, trunc, when

from partpulse.folders import Folder
from partpulse.periods import REPORT_DAYS
from partpulse.plans.evidence import RECENT_DAYS
from partpulse.sinks.scratch import resolve_output_folder
from partpulse.sinks.tables import AppendTable, VersionedTable
from partpulse.sources.calendar import Calendar
from partpulse.sources.schemas import FACTS, PAIR_KEYS, SCHEMAS
from partpulse.sources.warehouse import Warehouse

ARCHIVE_TABLE = "archived_facts"
COMPACTED_FACTS_TABLE = "compacted_facts"


def fact_history_compaction(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_day: int = REPORT_DAYS.last,
) -> DataFrame:
    """Aggregate facts in old weeks by week start date and all others by day, and archive the old rows.

    A week is old if it ended more than 28 days before ``run_day``. Weekly reports are unaffected, as are daily
    reports from that day on. Only rows not yet archived are appended, including late-arriving ones. Old weeks are
    aggregated from the archive, so their rows may be deleted from the source afterwards. The source itself must
    never be compacted. The new table version is published only once it is fully written.
    """
    warehouse = Warehouse(spark, source)
    folder = resolve_output_folder(spark, output)
    facts = warehouse.facts
    old_days = broadcast(_old_days(warehouse.calendar, run_day))
    archive = AppendTable(folder / ARCHIVE_TABLE, SCHEMAS[FACTS])
    old_facts = facts.join(old_days, "date_key", "left_semi")
    archive.append(
        old_facts.exceptAll(archive.read().select(*old_facts.columns))
        if archive.folder.exists()
        else old_facts
    )

    weekly_facts = (
        archive.read()
        .join(old_days, "date_key")
        .withColumn("date_key", col("week_start"))
    )
    daily_facts = facts.join(old_days, "date_key", "left_anti")
    combined = weekly_facts.selectExpr(*facts.columns, "'week' as grain").unionByName(
        daily_facts.selectExpr("*", "'day' as grain")
    )
    aggregated = combined.groupBy("date_key", *PAIR_KEYS, "grain").agg(
        F.sum("clicks").alias("clicks"),
        F.max("loaded_at").alias("loaded_at"),
        count("*").alias("source_rows"),
    )
    compacted_table = compacted_facts_table(folder)
    compacted_table.publish(aggregated.withColumn("month", trunc("date_key", "month")))
    return compacted_table.read().drop("month")


def compacted_facts_table(output: Folder) -> VersionedTable:
    """Return the table ``fact_history_compaction`` maintains in ``output``. Use it for all reads."""
    schema = f"{SCHEMAS[FACTS]}, grain string, source_rows bigint, month date"
    return VersionedTable(output / COMPACTED_FACTS_TABLE, schema, "month")


def _old_days(calendar: Calendar, run_day: int) -> DataFrame:
    """Return the ``date_key`` of each day in an old week, with that week's first day as ``week_start``."""
    week_window = Window.partitionBy("week_ord")
    is_old = F.max("date_ord").over(week_window) < run_day - RECENT_DAYS
    return calendar.frame.select(
        "date_key",
        when(is_old, F.min("date_key").over(week_window)).alias("week_start"),
    ).dropna()
