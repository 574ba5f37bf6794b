"""Read the input tables from a folder of Parquet datasets or from a Spark catalog."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from partpulse.folders import Folder
from partpulse.functions.columns import column_types, conform_to_schema
from partpulse.functions.names import has_pair, is_reportable
from partpulse.periods import Span
from partpulse.sources.calendar import Calendar
from partpulse.sources.schemas import DATES, FACTS, SCHEMAS

CATALOG_PREFIX = "catalog:"


class Warehouse:
    """Batch and streaming reader for the input tables in ``source``.

    ``source`` is either a folder on any Spark-supported file system, containing a ``<table>.parquet`` file or
    folder per table, or ``catalog:<namespace>`` to read ``<namespace>.<table>`` from the session's catalog.
    """

    def __init__(self, spark: SparkSession, source: str) -> None:
        self.spark = spark
        self.source = str(source)

    def read(self, table: str) -> DataFrame:
        """Read ``table`` with its declared schema."""
        if name := self._catalog_name(table):
            return self._as_declared(self.spark.read.table(name), table)
        return self.spark.read.schema(SCHEMAS[table]).parquet(self._folder(table).path)

    def stream(self, table: str, files_per_batch: int) -> DataFrame:
        """Read ``table`` as a stream of its existing and newly arriving files."""
        # The default maxFileAge ignores files more than a week older than the newest one.
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
        )
        if name := self._catalog_name(table):
            return self._as_declared(reader.table(name), table)
        folder = self._folder(table)
        # Streaming a single file requires a glob pattern, but a glob would hide a folder's partition columns.
        path = (
            f"{folder.path[:-1]}[{folder.path[-1]}]"
            if folder.is_file()
            else folder.path
        )
        return reader.schema(SCHEMAS[table]).parquet(path)

    @cached_property
    def calendar(self) -> Calendar:
        """The validated date dimension."""
        return Calendar(self.read(DATES))

    @cached_property
    def facts(self) -> DataFrame:
        """The daily click counts, unfiltered."""
        return self.read(FACTS)

    def reportable_facts(self, weeks: Span | None = None) -> DataFrame:
        """Return the facts valid for every report, with calendar ordinals, for ``weeks`` (default: all weeks)."""
        return self.calendar.within(
            self.facts.filter(is_reportable()),
            weeks or self.calendar.extent("week_ord"),
        )

    def named_facts(self, weeks: Span) -> DataFrame:
        """Like ``reportable_facts``, but include rows with path-like manufacturer names."""
        return self.calendar.within(self.facts.filter(has_pair()), weeks)

    def _folder(self, table: str) -> Folder:
        return Folder(self.spark, self.source) / f"{table}.parquet"

    def _catalog_name(self, table: str) -> str | None:
        in_catalog = self.source.startswith(CATALOG_PREFIX)
        return (
            f"{self.source.removeprefix(CATALOG_PREFIX)}.{table}"
            if in_catalog
            else None
        )

    @staticmethod
    def _as_declared(df: DataFrame, table: str) -> DataFrame:
        """Conform a catalog table to its declared schema, skipping missing columns such as load timestamps.

        Only queries that need a missing column will fail.
        """
        lowercased = df.toDF(*map(str.lower, df.columns))
        declared_types = column_types(SCHEMAS[table]).items()
        return conform_to_schema(
            lowercased,
            ", ".join(
                f"{column} {dtype}"
                for column, dtype in declared_types
                if column in lowercased.columns
            ),
        )
