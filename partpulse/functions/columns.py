"""Helpers for DataFrame columns and schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, named_struct
from pyspark.sql.types import StructType


def record(**fields: Column) -> Column:
    """Build a struct column from the given named fields."""
    return named_struct(
        *(arg for name, value in fields.items() for arg in (lit(name), value))
    )


def explode_records(*records: Column) -> Column:
    """Return a generator expression that emits one row per struct. All ``records`` must share a schema."""
    return inline(array(*records))


def with_columns_computed_once(df: DataFrame, /, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters reuse their values instead of recomputing them.

    Spark inlines a regular column's expression into every filter that references it. It does not inline
    generator output, so the columns are emitted through a single-row generator. They are computed in the
    preceding projection, because a generator containing a lambda is evaluated entirely in interpreted mode.
    """
    computed_df = df.select("*", record(**columns).alias("_computed"))
    return computed_df.select("*", explode_records(col("_computed"))).drop("_computed")


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select, order and cast columns to match the DDL ``schema``.

    A value that cannot be cast fails the query, whether or not the session is in ANSI mode.
    """
    source_types = dict(df.dtypes)
    return df.selectExpr(
        *(
            name if source_types[name] == data_type else _checked_cast(name, data_type)
            for name, data_type in column_types(schema).items()
        )
    )


def fits_schema(schema: str) -> Column:
    """Return a predicate that is true for rows that ``conform_to_schema`` accepts."""
    checks = (
        f"({name} is null or try_cast({name} as {data_type}) is not null)"
        for name, data_type in column_types(schema).items()
    )
    return expr(" and ".join(checks))


@cache
def column_types(schema: str) -> Mapping[str, str]:
    """Map each column in the DDL ``schema`` to its SQL type, preserving column order."""
    return {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union ``dfs`` by column name. If ``fill_missing`` is set, fill missing columns with null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=fill_missing), dfs
    )


def _checked_cast(name: str, data_type: str) -> str:
    error_expr = f"raise_error(concat('overflow: {name} = ', string({name}), ' does not fit {data_type}'))"
    return f"if({name} is null, null, coalesce(try_cast({name} as {data_type}), {error_expr})) as {name}"
