"""Output tables for the underperforming and trending reports, partitioned by as-of day or week."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from partpulse.folders import Folder
from partpulse.functions.columns import conform_to_schema, union_all
from partpulse.periods import Span
from partpulse.plans.layouts import LAYOUTS, Grain, combined_schema
from partpulse.sinks.scratch import eager_checkpoint
from partpulse.sinks.tables import PartitionedTable
from partpulse.sources.schemas import PAIR_KEYS


class ReportTables:
    """The two report tables for one grain, stored under ``output``.

    Write methods take the rows of both reports, as returned by ``to_combined_schema``. The rows are materialized once
    and validated against the column types before any write, so a numeric overflow leaves both tables unchanged.

    Each table records its fully written days or weeks, with their write IDs, in its own folder. This metadata
    is therefore replaced or dropped together with the table.
    """

    def __init__(self, output: Folder, grain: Grain) -> None:
        self.grain = grain
        self.keys = (grain.ordinal, *PAIR_KEYS)
        self.tables = {
            layout: PartitionedTable(
                output / layout.table_name(grain), layout.schema(grain), grain.ordinal
            )
            for layout in LAYOUTS
        }

    def read(self, ordinals: Span | None = None) -> DataFrame:
        """Read both tables in the combined schema, optionally filtered to the given as-of days or weeks."""
        reports = (
            layout.as_labelled(table.read()) for layout, table in self.tables.items()
        )
        rows = conform_to_schema(
            union_all(reports, fill_missing=True), combined_schema(self.grain)
        )
        return rows.filter(ordinals.holds(self.grain.ordinal)) if ordinals else rows

    def held(self) -> dict[int, str]:
        """Return the write ID of each day or week that the same write committed to both tables, even if empty."""
        first_ids, second_ids = map(_read_write_ids, self.tables.values())
        return dict(first_ids.items() & second_ids.items())

    def reset_to(self, rows: DataFrame, ordinal: int) -> None:
        """Fully overwrite both tables with the ``rows`` of a single as-of day or week."""
        write_id = new_write_id()

        def overwrite_table(table: PartitionedTable, table_rows: DataFrame) -> None:
            _save_write_ids(table, {})
            table.reset_to(table_rows, ordinal)
            _save_write_ids(table, {ordinal: write_id})

        self._write_both(rows, overwrite_table)

    def replace_range(
        self, rows: DataFrame, ordinals: Span, write_id: str | None = None
    ) -> None:
        """Overwrite the given as-of days or weeks with ``rows``, leaving other partitions unchanged."""
        new_ids = dict.fromkeys(ordinals, write_id or new_write_id())

        def overwrite_partitions(
            table: PartitionedTable, table_rows: DataFrame
        ) -> None:
            retained_ids = {
                ordinal: id_
                for ordinal, id_ in _read_write_ids(table).items()
                if ordinal not in ordinals
            }
            _save_write_ids(table, retained_ids)
            table.replace_partitions(table_rows, ordinals)
            _save_write_ids(table, retained_ids | new_ids)

        self._write_both(rows, overwrite_partitions)

    def merge(self, rows: DataFrame, outdated: DataFrame) -> None:
        """Delete the rows matching ``outdated`` and upsert ``rows``, keyed by ``report``, as-of ordinal and pair."""
        validated = self._checked(rows)
        for layout, table in self.tables.items():
            table.merge(
                layout.own_rows(validated, self.grain),
                self.keys,
                outdated.filter(layout.rule.applies),
            )

    def _write_both(
        self, rows: DataFrame, write_fn: Callable[[PartitionedTable, DataFrame], None]
    ) -> None:
        """Write both tables concurrently, because much of each write is spent committing files serially."""
        validated = self._checked(rows)
        rows_per_table = [
            layout.own_rows(validated, self.grain) for layout in self.tables
        ]
        with ThreadPoolExecutor(len(self.tables)) as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(rows.sparkSession)(write_fn),
                    table,
                    table_rows,
                )
                for table, table_rows in zip(
                    self.tables.values(), rows_per_table, strict=True
                )
            ]
        for future in futures:
            future.result()

    def _checked(self, rows: DataFrame) -> DataFrame:
        return eager_checkpoint(conform_to_schema(rows, combined_schema(self.grain)))


def new_write_id() -> str:
    """Generate a unique write ID."""
    return uuid.uuid4().hex


def _read_write_ids(table: PartitionedTable) -> dict[int, str]:
    return dict(table.folder.read_note("held") or [])


def _save_write_ids(table: PartitionedTable, write_ids: dict[int, str]) -> None:
    table.folder.write_note("held", sorted(write_ids.items()))
