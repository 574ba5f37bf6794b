"""Helpers for writing small test warehouses and comparing results."""

from __future__ import annotations

import datetime as dt
import io
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from partpulse.definitions import load_sql_definitions
from partpulse.sources.schemas import DATES, SCHEMAS

WEEK_417_START = dt.date(2024, 12, 30)
DAY_4744 = dt.date(2024, 12, 26)

_ARROW_TYPES = {
    "date": pa.date32(),
    "string": pa.string(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def date_of(week: int, weekday: int = 0) -> dt.date:
    return WEEK_417_START + dt.timedelta(weeks=week - 417, days=weekday)


def ordinal_of(date: dt.date) -> int:
    return 4744 + (date - DAY_4744).days


def timestamp_at(date: dt.date, hours: float = 0) -> dt.datetime:
    return dt.datetime.combine(date, dt.time(), dt.UTC) + dt.timedelta(hours=hours)


def calendar_rows(first_week: int = 380, last_week: int = 460) -> list[tuple]:
    days = (
        (week, date_of(week, weekday))
        for week in range(first_week, last_week + 1)
        for weekday in range(7)
    )
    return [
        (date, date, date.year, ordinal_of(date), week, f"{date:%G-W%V}")
        for week, date in days
    ]


def make_fact(
    date: dt.date,
    mfr_name: str | None,
    part_number: str | None,
    clicks: int | None,
    hours: float = 26,
) -> tuple:
    """Build a fact row with a load timestamp ``hours`` after midnight UTC on ``date``."""
    return date, mfr_name, part_number, clicks, timestamp_at(date, hours)


def weekly_facts(
    mfr_name: str | None,
    part_number: str | None,
    clicks_by_week: Mapping[int, int | None],
) -> list[tuple]:
    """Build one fact row for the Wednesday of each given week."""
    return [
        make_fact(date_of(week, 2), mfr_name, part_number, clicks_by_week[week])
        for week in clicks_by_week
    ]


def add_file(root: Path | str, table: str, rows: Iterable[Sequence]) -> None:
    """Append a Parquet file to an input table."""
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, SCHEMAS[table].split(","))
    )
    table_dir = Path(root) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    pq.write_table(
        _to_arrow_table(schema, rows),
        file := table_dir / f"part-{file_index:04}.parquet",
    )
    # Streaming file sources process files in modification time order, so the mtimes must be distinct.
    os.utime(file, (file.stat().st_mtime + file_index,) * 2)


def write_warehouse(root: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables. Omitted tables are empty, except for the calendar, which gets default rows."""
    for table in SCHEMAS:
        add_file(
            root, table, tables.get(table, calendar_rows() if table == DATES else [])
        )
    return str(root)


def connect_duckdb(source: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(source) / f"{table}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def run_reference_sql(source: str, query_name: str) -> list[tuple]:
    """Run a query's reference SQL definition in DuckDB and return the sorted rows."""
    return collect_rows(
        connect_duckdb(source).sql(load_sql_definitions()[query_name]).to_arrow_table()
    )


def create_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(_to_arrow_table(arrow_schema, rows))


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the process running a job."""


@contextmanager
def stopping_at(
    owner: type, method: str, call: int = 1, when: Callable[..., bool] = lambda *_: True
) -> Iterator[None]:
    """Patch a method to raise ``SimulatedCrash`` instead of running the ``call``-th invocation that satisfies ``when``."""
    original = getattr(owner, method)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if when(*args) and next(call_counter) == call:
            raise SimulatedCrash
        return original(*args, **kwargs)

    with patch.object(owner, method, wrapper):
        yield


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the result as sorted tuples, with timestamps converted to naive UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table
    )
    return sort_rows(zip(*(column.to_pylist() for column in columns), strict=True))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows),
        key=lambda row: [repr(value) for value in row if not isinstance(value, float)],
    )


def assert_same_rows(
    actual: Sequence[tuple], expected: Sequence[tuple], tolerance: float = 1e-9
) -> None:
    for row, expected_row in zip(actual, expected, strict=False):
        if row != expected_row:
            assert all(
                _matches(a, b, tolerance)
                for a, b in zip(row, expected_row, strict=True)
            ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def _to_arrow_table(schema: pa.Schema, rows: Iterable[Sequence]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def _matches(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=1e-15)
    return actual == expected
