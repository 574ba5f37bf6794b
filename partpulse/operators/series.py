"""Weekly series: all weeks of a product in one row, so that any lookback window is an array slice.

A series is built by hash aggregation into a fixed-width row. Map-side aggregation handles hot
products, and no later step joins, sorts or scans the facts again, however many as-of weeks there are.

``build_windows`` returns one row per key and as-of ``week_ord``. Read these rows through the accessors in the last
part of this module, which take weeks as offsets from the as-of week. These are the underlying columns
for a product with 5 clicks, no facts, only null clicks and 2 clicks in the four weeks before its as-of week:

    week_sums    [5, null, null, 2]  the click sum of each week, oldest first
    week_flags   0b1101              bit i is set if week i has facts
    week_values  [5, 2]              the non-null sums
    value_flags  0b1001              bit i is set if week i has a non-null sum
    week_place   4                   the index that the as-of week would have in week_sums
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, expr, when, zeroifnull

from partpulse.functions.arrays import nulls_as_zeros, array_scan
from partpulse.functions.columns import with_columns_computed_once, union_all
from partpulse.functions.statistics import (
    MAX_EXACT_DOUBLE_INT,
    moment_columns,
    with_mean_and_stdev,
    with_approx_stats,
)
from partpulse.operators.partitions import spread_out
from partpulse.periods import HALF_YEAR, Span
from partpulse.sources.schemas import PAIR_KEYS

# The weeks that have facts are stored as a bitmask in one signed 64-bit integer.
MAX_WEEKS = 63


class OffsetColumns(NamedTuple):
    """Names of the two columns that hold each row's first and last offset."""

    first: str
    last: str


Offsets = Span | OffsetColumns


# Building series


def build_windows(
    read_facts: Callable[[Span], DataFrame],
    as_of: Span,
    offsets: Span = HALF_YEAR,
    keys: Sequence[str] = PAIR_KEYS,
) -> DataFrame:
    """Return one row per key and week in ``as_of``, with a series covering the weeks at ``offsets`` from it.

    ``read_facts(weeks)`` returns the rows of those weeks, with ``keys``, ``week_ord`` and ``clicks``.
    A key may get rows for as-of weeks whose window contains none of its facts.
    """
    collect_series = collect if len(as_of) == 1 else collect_spread_out
    return slide_windows(
        lambda weeks: collect_series(read_facts(weeks), weeks, keys),
        as_of,
        offsets,
        keys,
    )


def slide_windows(
    build_series: Callable[[Span], DataFrame],
    as_of: Span,
    offsets: Span = HALF_YEAR,
    keys: Sequence[str] = PAIR_KEYS,
) -> DataFrame:
    """Like ``build_windows``, but the caller runs ``collect``. A range too long for one series is split into chunks."""
    if len(as_of) == 1:
        weeks = as_of.reaching(offsets)
        return as_of_week(build_series(weeks), weeks, as_of.first)
    chunk_dfs = []
    for chunk in as_of_chunks(as_of, offsets):
        weeks = chunk.reaching(offsets)
        chunk_dfs.append(
            explode_as_of_weeks(
                _repartition_for_explode(build_series(weeks), keys), weeks, chunk
            )
        )
    return union_all(chunk_dfs)


def as_of_chunks(as_of: Span, offsets: Span) -> list[Span]:
    """Split ``as_of`` into chunks that each fit in one series, including the weeks at ``offsets`` from them."""
    return as_of.chunks(MAX_WEEKS - len(offsets) + 1)


def collect(
    facts: DataFrame,
    weeks: Span,
    keys: Sequence[str] = PAIR_KEYS,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per key with ``week_sums``, ``week_flags`` and any ``extra`` aggregates. Supports streaming."""
    return pivot(
        facts,
        weeks,
        keys,
        [period_bitmask("week_ord", weeks).alias("week_flags"), *extra],
    )


def collect_spread_out(
    facts: DataFrame, weeks: Span, keys: Sequence[str] = PAIR_KEYS
) -> DataFrame:
    """Like ``collect``, for series shared by many as-of weeks, which need an explicit repartition anyway.

    Weeks are summed before that shuffle and pivoted after it. Map-side aggregation barely reduces facts stored by
    date, so each would otherwise be shuffled as a whole series.
    """
    weekly = facts.groupBy(*keys, "week_ord").agg(F.sum("clicks").alias("clicks"))
    return collect(_repartition_for_explode(weekly, keys), weeks, keys)


def pivot(
    facts: DataFrame,
    weeks: Span,
    keys: Sequence[str] = PAIR_KEYS,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per key with a ``week_sums`` array over any number of ``weeks``, plus ``extra`` aggregates."""
    # Facts arrive in date order. If each new week hit a sum that no earlier row had used, the JVM would
    # recompile the aggregation every time. So each key's weeks are rotated by its hash, then rotated back.
    rotation = f"pmod(hash({keys[-1]}), {len(weeks)})"
    slot = when(
        weeks.holds("week_ord"),
        expr(f"(week_ord - {weeks.first} + {rotation}) % {len(weeks)}"),
    )
    grouped = facts.withColumn("slot", slot).groupBy(*keys)
    rotated = grouped.agg(
        sums_by_period("slot", weeks.shift(-weeks.first)).alias("week_sums"), *extra
    )
    return rotated.withColumn(
        "week_sums",
        expr(f"slice(concat(week_sums, week_sums), {rotation} + 1, {len(weeks)})"),
    )


def as_of_week(series_df: DataFrame, weeks: Span, week: int) -> DataFrame:
    """Set ``week`` as the as-of week of each series collected over ``weeks``."""
    return _with_compacted_values(series_df).selectExpr(
        "*", f"{week} as week_ord", f"{week - weeks.first} as week_place"
    )


def explode_as_of_weeks(series_df: DataFrame, weeks: Span, as_of: Span) -> DataFrame:
    """Explode each series collected over ``weeks`` into one row per ``week_ord`` in ``as_of``."""
    return (
        _with_compacted_values(series_df)
        .withColumns(
            {
                "running_total": _prefix_sums("double(x)"),
                "running_squares": _prefix_sums("pow(x, 2)"),
            }
        )
        .selectExpr("*", f"explode(sequence({as_of.first}, {as_of.last})) as week_ord")
        .selectExpr("*", f"week_ord - {weeks.first} as week_place")
    )


def explode_active_weeks(series_df: DataFrame, weeks: Span) -> DataFrame:
    """Unpivot ``collect`` output into one row with ``week_ord`` and ``clicks`` for each week that has facts."""
    return (
        series_df.selectExpr("*", "posexplode(week_sums) as (week_place, clicks)")
        .filter("getbit(week_flags, week_place) = 1")
        .selectExpr(
            "* except (week_sums, week_flags, week_place)",
            f"{weeks.first} + week_place as week_ord",
        )
    )


# Aggregates over facts


def sums_by_period(period_col: str, span: Span) -> Column:
    """Return an array with the click sum for each value of ``period_col`` in ``span``, null where there is none."""
    sum_exprs = (f"sum(clicks) filter (where {period_col} = {value})" for value in span)
    return expr(f"array({', '.join(sum_exprs)})")


def period_bitmask(period_col: str, span: Span) -> Column:
    """Return a bitmask in which bit ``i`` is set if any row has ``period_col`` equal to ``span.first + i``."""
    if len(span) > MAX_WEEKS:
        raise ValueError(f"span {span} is longer than {MAX_WEEKS}")
    in_span = f"{period_col} between {span.first} and {span.last}"
    return expr(f"bit_or(if({in_span}, shiftleft(1L, {period_col} - {span.first}), 0))")


def clicks_in(weeks: Span) -> Column:
    """Sum the clicks of the rows whose ``week_ord`` is in ``weeks``; 0 if there are none."""
    return zeroifnull(F.sum(when(weeks.holds("week_ord"), col("clicks"))))


def count_distinct_periods(period_col: str, span: Span) -> Column:
    """Count the distinct values of ``period_col`` in a ``span`` of any length."""
    return sum(
        bit_count(period_bitmask(period_col, chunk)) for chunk in span.chunks(MAX_WEEKS)
    )


# Series accessors


def sum_at(offset: int) -> Column:
    """Return the click sum of the week at ``offset``; null if it has no facts or only null clicks."""
    return expr(f"week_sums[week_place + {offset}]")


def sums(offsets: Span) -> Column:
    """Return an array of ``sum_at`` for each week in the window, oldest first."""
    return expr(f"slice(week_sums, week_place + {offsets.first} + 1, {len(offsets)})")


def sums_or_zeros(offsets: Span) -> Column:
    """Like ``sums``, with 0 in place of null."""
    return nulls_as_zeros(sums(offsets))


def values(offsets: Offsets) -> Column:
    """Like ``sums``, without the nulls."""
    return expr(_slice_values(offsets))


def total(offsets: Offsets) -> Column:
    """Return the total clicks in the window; 0 if there are none."""
    return expr(f"aggregate({_slice_values(offsets)}, 0L, (sum, x) -> sum + x)")


def moments(df: DataFrame, offsets: Offsets) -> dict[str, Column]:
    """Return columns for the window's history of non-null sums and its moments (``partpulse.functions.statistics``).

    When many as-of weeks share a series and its prefix sums are exact, their differences avoid summing each window.
    """
    columns = {
        "history": values(offsets),
        **moment_columns(_slice_values(offsets)),
        "valued_weeks": valued_weeks(offsets),
    }
    if "running_squares" in df.columns:
        start, end = _value_bounds(offsets)
        is_exact = expr(f"running_squares[{end}] < {MAX_EXACT_DOUBLE_INT}")
        for name in ("total", "squares"):
            difference = expr(f"running_{name}[{end}] - running_{name}[{start}]")
            columns[name] = when(is_exact, difference).otherwise(columns[name])
    return columns


def with_baseline(df: DataFrame, offsets: Offsets) -> DataFrame:
    """Add ``historic_mean`` and ``historic_stdev`` of the window's non-null sums."""
    return with_mean_and_stdev(
        with_approx_stats(with_columns_computed_once(df, **moments(df, offsets)))
    )


def valued_weeks(offsets: Offsets) -> Column:
    """Count the weeks in the window that have a non-null click sum."""
    return expr(f"bit_count({_slice_bits('value_flags', offsets)})")


def active_weeks(offsets: Offsets) -> Column:
    """Count the weeks in the window that have facts, including those with 0 or null clicks."""
    return expr(f"bit_count({_slice_bits('week_flags', offsets)})")


def has_facts_at_offset(offset: int) -> Column:
    """Return whether the week at ``offset`` has facts."""
    return expr(f"getbit(week_flags, week_place + {offset}) = 1")


def last_active_week(offset: int) -> Column:
    """Return the series' latest ``week_ord`` with facts, at or before ``offset``; null if there is none."""
    return expr(
        f"week_ord - week_place + length(bin(nullif({_bits_before('week_flags', offset + 1)}, 0))) - 1"
    )


def max_abs_clicks() -> Column:
    """Return the maximum absolute click sum in the whole series. A filter on it runs once per key."""
    return expr("greatest(array_max(week_values), -array_min(week_values))")


def _repartition_for_explode(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition rows before they are exploded, keeping all series of one pair in the same partition."""
    return spread_out(df, PAIR_KEYS if set(PAIR_KEYS) <= set(keys) else keys)


def _bits_before(flags_col: str, offset: int | str) -> str:
    return f"({flags_col} & ~shiftleft(-1L, week_place + {offset}))"


def _slice_bits(flags_col: str, offsets: Offsets) -> str:
    masked_bits = _bits_before(flags_col, f"{offsets.last} + 1")
    return f"shiftright({masked_bits}, week_place + {offsets.first})"


def _value_bounds(offsets: Offsets) -> list[str]:
    """Return SQL expressions for the window's start and exclusive end index in ``week_values``."""
    return [
        f"bit_count({_bits_before('value_flags', bound)})"
        for bound in (offsets.first, f"{offsets.last} + 1")
    ]


def _slice_values(offsets: Offsets) -> str:
    start, end = _value_bounds(offsets)
    return f"slice(week_values, {start} + 1, {end} - {start})"


def _with_compacted_values(series_df: DataFrame) -> DataFrame:
    return with_columns_computed_once(
        series_df,
        week_values=expr("array_compact(week_sums)"),
        value_flags=expr(
            "aggregate(reverse(week_sums), 0L, (flags, x) -> shiftleft(flags, 1) | nvl2(x, 1L, 0L))"
        ),
    )


def _prefix_sums(term: str) -> Column:
    """Return the cumulative sums of ``term`` over the values ``x`` of a series, with a leading 0."""
    return array_scan(
        expr(f"concat(array(0), transform(week_values, x -> {term}))"), operator.add
    )
