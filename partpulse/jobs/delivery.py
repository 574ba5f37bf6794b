"""Export the weekly reports as CSV files, with one folder per report and manufacturer, plus a manifest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    concat_ws,
    count,
    count_if,
    lit,
    lower,
    regexp_replace,
    sha2,
    substring,
)

from partpulse.functions.columns import conform_to_schema
from partpulse.periods import REPORT_WEEK, Span
from partpulse.plans.layouts import (
    LAYOUTS,
    WIDE_TYPES,
    WEEK,
    ReportLayout,
    combined_schema,
)
from partpulse.plans.reports import build_combined_reports
from partpulse.session import get_shuffle_partitions
from partpulse.sinks.scratch import eager_checkpoint, resolve_output_folder
from partpulse.sinks.tables import Table
from partpulse.sources.warehouse import Warehouse

MANIFEST_TABLE = "manifest"
MANIFEST_SCHEMA = "report string, mfr_name string, row_count bigint, confident_count bigint, folder string"

# RFC 4180 quoting, preserving whitespace and line breaks in names.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "quoteAll": True,
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_SLUG_LENGTH = 40
_DIGEST_LENGTH = 32


def mfr_report_export(
    spark: SparkSession, source: str, output: str | None = None, week: int = REPORT_WEEK
) -> DataFrame:
    """Write one week's reports as CSV files per manufacturer, overwriting the last export, and return the manifest."""
    folder = resolve_output_folder(spark, output)
    warehouse = Warehouse(spark, source)
    reports = build_combined_reports(
        warehouse.facts, warehouse.calendar, WEEK, Span.at(week)
    )
    export_df = eager_checkpoint(
        conform_to_schema(reports, combined_schema(WEEK, WIDE_TYPES))
    )
    # Clear the manifest first so an interrupted run cannot leave it pointing at deleted folders.
    manifest = Table(folder / MANIFEST_TABLE, MANIFEST_SCHEMA)
    manifest.clear()
    for layout in LAYOUTS:
        report_df = layout.own_rows(export_df, WEEK, WIDE_TYPES).withColumn(
            "mfr", folder_name()
        )
        # Range partitioning gives a small manufacturer one file and splits a large one across several tasks.
        partitioned_df = report_df.repartitionByRange(
            get_shuffle_partitions(spark), "mfr", "part_number"
        )
        writer = (
            partitioned_df.sortWithinPartitions("mfr", "part_number")
            .write.partitionBy("mfr")
            .mode("overwrite")
        )
        writer.options(partitionOverwriteMode="static", **CSV_OPTIONS).csv(
            (folder / layout.rule.report).path
        )

    counts = export_df.groupBy("report", "mfr_name").agg(
        count("*").alias("row_count"),
        count_if("confidence_met").alias("confident_count"),
    )
    manifest.replace(
        counts.withColumn("folder", concat("report", lit("/mfr="), folder_name()))
    )
    return manifest.read()


def read_delivery(spark: SparkSession, output: str, layout: ReportLayout) -> DataFrame:
    """Read one report back from the exported CSV files."""
    reader = spark.read.schema(layout.schema(WEEK, WIDE_TYPES)).options(
        recursiveFileLookup=True, **CSV_OPTIONS
    )
    # Spark reads an empty field as null, but a reported manufacturer is never null.
    return reader.csv(
        (resolve_output_folder(spark, output) / layout.rule.report).path
    ).fillna("", "mfr_name")


def folder_name() -> Column:
    """Build a short, path-safe folder name from any ``mfr_name``.

    The slug prefix is human-readable. The hash of the full name disambiguates names with the same slug.
    """
    slug = substring(
        lower(regexp_replace("mfr_name", "[^A-Za-z0-9]+", "_")), 1, _SLUG_LENGTH
    )
    return concat_ws("-", slug, substring(sha2("mfr_name", 256), 1, _DIGEST_LENGTH))
