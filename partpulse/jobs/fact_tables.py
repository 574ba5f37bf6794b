"""Jobs that produce fact tables: load exports, quarantine invalid facts, and merge corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trunc

from partpulse.folders import Folder
from partpulse.functions.columns import union_all
from partpulse.functions.names import USABLE, verdict
from partpulse.operators.joins import narrow_to
from partpulse.operators.partitions import (
    small_scans,
    spread_out,
    estimate_num_partitions,
)
from partpulse.sinks.scratch import eager_checkpoint, resolve_output_folder
from partpulse.sinks.tables import AppendTable, Table, VersionedTable
from partpulse.sources import exports
from partpulse.sources.corrections import (
    merge_corrections,
    is_valid,
    get_latest_corrections,
)
from partpulse.sources.schemas import (
    CORRECTIONS,
    DAILY_CLICKS_SCHEMA,
    EXPORT_LINES,
    FACTS,
    PAIR_KEYS,
    SCHEMAS,
)
from partpulse.sources.warehouse import Warehouse

EXPORTED_FACTS_TABLE = "exported_facts"
BAD_LINES_TABLE = "quarantined_export_lines"
CLEAN_FACTS_TABLE = "clean_facts"
BAD_FACTS_TABLE = "quarantined_facts"
MERGED_FACTS_TABLE = "merged_facts"
BAD_CORRECTIONS_TABLE = "quarantined_corrections"

EXPORTED_FACTS_SCHEMA = (
    f"line_id bigint, file_name string, line_no int, {DAILY_CLICKS_SCHEMA}"
)
CLEAN_FACTS_SCHEMA = "date_key date, date_ord int, week_ord int, mfr_name string, part_number string, clicks bigint"

# A task that applies corrections buffers a row for nearly every input fact, so it gets half the usual input size.
CORRECTION_SCAN_WEIGHT = 2


def fact_export_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Append valid CSV export lines to a typed fact table and quarantine the rest.

    Lines are keyed by file name and line number, so reloading a file is idempotent and an interrupted load is
    completed by the next run. Returns every line of both tables with its status.
    """
    folder = resolve_output_folder(spark, output)
    lines = Warehouse(spark, source).read(EXPORT_LINES)
    facts_table = AppendTable(folder / EXPORTED_FACTS_TABLE, EXPORTED_FACTS_SCHEMA)
    quarantine = AppendTable(
        folder / BAD_LINES_TABLE, f"{SCHEMAS[EXPORT_LINES]}, status string"
    )
    if facts_table.folder.exists():
        loaded_keys = union_all(
            table.read().select("file_name", "line_no")
            for table in (facts_table, quarantine)
        )
        lines = lines.join(
            narrow_to(loaded_keys, lines.select("file_name").distinct()),
            loaded_keys.columns,
            "left_anti",
        )
    parsed = eager_checkpoint(exports.parse_lines(lines))
    facts_table.append(parsed.filter(col("status") == exports.STATUS_OK))
    quarantine.append(parsed.filter(col("status") != exports.STATUS_OK))
    all_lines = union_all(
        [
            facts_table.read().withColumn("status", lit(exports.STATUS_OK)),
            quarantine.read(),
        ],
        fill_missing=True,
    )
    return all_lines.select("line_id", "file_name", "status", *exports.FIELDS)


def clean_fact_table(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the facts valid for reporting, partitioned by week, and quarantine the rest with a rejection reason.

    Both tables are overwritten. Neither write shuffles; input clustered by date produces few files per week.
    """
    folder = resolve_output_folder(spark, output)
    warehouse = Warehouse(spark, source)
    classified_facts = warehouse.calendar.attach(warehouse.facts, "left").withColumn(
        "reason", verdict()
    )
    quarantine = Table(folder / BAD_FACTS_TABLE, f"{SCHEMAS[FACTS]}, reason string")
    quarantine.replace(classified_facts.filter(col("reason") != USABLE))
    clean_table = Table(
        folder / CLEAN_FACTS_TABLE, CLEAN_FACTS_SCHEMA, partition_by="week_ord"
    )
    clean_table.replace(classified_facts.filter(col("reason") == USABLE))
    return clean_table.read()


def fact_corrections_merge(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge upserts and deletes of daily counts into the facts, using the latest correction for each key.

    The merged table is published only once it is fully written. Corrections with an unknown ``op`` are quarantined.
    """
    folder = resolve_output_folder(spark, output)
    merged_table = merged_facts_table(folder)
    corrected_facts = apply_corrections(Warehouse(spark, source), folder)
    with small_scans(spark, CORRECTION_SCAN_WEIGHT):
        merged_table.publish(
            corrected_facts.withColumn("month", trunc("date_key", "month"))
        )
    return merged_table.read().drop("month")


def apply_corrections(warehouse: Warehouse, output: Folder) -> DataFrame:
    """Quarantine invalid corrections under ``output`` and return the facts with the valid ones applied.

    The result is partitioned by ``spread_out``, so write it under ``small_scans`` with ``CORRECTION_SCAN_WEIGHT``.
    """
    corrections = warehouse.read(CORRECTIONS)
    Table(output / BAD_CORRECTIONS_TABLE, SCHEMAS[CORRECTIONS]).replace(
        corrections.filter(~is_valid()).distinct()
    )
    # Each product-month stays in one task, and so in one file, while a high-volume product is split by month.
    num_partitions = estimate_num_partitions(warehouse.facts, CORRECTION_SCAN_WEIGHT)
    facts, latest_corrections = (
        spread_out(
            df.withColumn("month", trunc("date_key", "month")),
            [*PAIR_KEYS, "month"],
            num_partitions,
        )
        for df in (warehouse.facts, get_latest_corrections(corrections))
    )
    return merge_corrections(facts, latest_corrections, extra_keys=["month"])


def merged_facts_table(output: Folder) -> VersionedTable:
    """Return the table ``fact_corrections_merge`` maintains in ``output``. Use it for all reads."""
    return VersionedTable(
        output / MERGED_FACTS_TABLE,
        f"{DAILY_CLICKS_SCHEMA}, origin string, month date",
        "month",
    )
