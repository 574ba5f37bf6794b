"""Compute trailing seven-day click sums for every day without exploding each fact into seven rows.

Days are grouped into eight-week blocks, and one aggregate row holds a key's sums for a whole block.
Only facts from the last six days of a block are duplicated into the next block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import array, bit_or, expr

from partpulse.functions.columns import with_columns_computed_once
from partpulse.periods import DAYS_PER_WEEK, Span

# The bitmask for a block and the six preceding days fits in one 64-bit integer.
BLOCK_DAYS = 8 * DAYS_PER_WEEK
_OVERLAP_DAYS = DAYS_PER_WEEK - 1
_WINDOW_MASK = 2**DAYS_PER_WEEK - 1


def build_blocks(
    facts: DataFrame, first_day: int, keys: Sequence[Column | str]
) -> DataFrame:
    """Aggregate facts into one row per key and ``block``. Expects ``date_ord`` to be ``first_day`` or later.

    ``block`` is the ``date_ord`` of the block's first day. ``day_sums[i]`` covers the seven-day window ending on day
    ``block + i``. Bits ``i`` to ``i + 6`` of ``day_flags`` indicate which days in that window have facts.
    """
    block_start = f"date_ord - (date_ord - {first_day}) % {BLOCK_DAYS}"
    exploded = facts.selectExpr(
        "*",
        f"explode(sequence({block_start}, date_ord + {_OVERLAP_DAYS}, {BLOCK_DAYS})) as block",
    )
    indexed = exploded.selectExpr("*", f"date_ord - block + {_OVERLAP_DAYS} as slot")
    sums = (
        f"sum(clicks) filter (where slot >= {i} and slot <= {i + _OVERLAP_DAYS})"
        for i in range(BLOCK_DAYS)
    )
    return indexed.groupBy(*keys, "block").agg(
        expr(f"array({', '.join(sums)}) as day_sums"),
        expr("bit_or(shiftleft(1L, slot)) as day_flags"),
    )


def accumulate_blocks(blocks: DataFrame, window: WindowSpec) -> DataFrame:
    """Compute cumulative sums and flags over an ordered ``window``. Each partition must lie within one ``block``."""
    cumulative = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = array(
        *(expr(f"sum(day_sums[{i}])").over(cumulative) for i in range(BLOCK_DAYS))
    )
    return blocks.withColumns(
        {"day_sums": sums, "day_flags": bit_or("day_flags").over(cumulative)}
    )


def explode_to_days(blocks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``clicks_7d`` and ``active_days`` per key and ``date_ord``, dropping windows with no facts."""
    days = blocks.selectExpr("*", "posexplode(day_sums) as (place, clicks_7d)")
    return days.selectExpr(
        *keys,
        "block + place as date_ord",
        "clicks_7d",
        f"bit_count(shiftright(day_flags, place) & {_WINDOW_MASK}) as active_days",
    ).filter("active_days > 0")


def collect(blocks: DataFrame, days: Span, keys: Sequence[str]) -> DataFrame:
    """Concatenate each key's blocks into one row covering ``days``, which must be whole calendar weeks.

    The row is also a collected weekly series (see ``partpulse.operators.series``), because every
    seventh trailing sum covers a calendar week.
    """
    block_map = expr("map_from_entries(collect_list((block, (day_sums, day_flags))))")
    grouped = blocks.groupBy(*keys).agg(block_map.alias("found"))
    block_starts = f"sequence({days.first}, {days.last}, {BLOCK_DAYS})"
    null_sums = f"array_repeat(null, {BLOCK_DAYS})"
    concatenated = grouped.selectExpr(
        *keys,
        f"flatten(transform({block_starts}, block -> coalesce(found[block].day_sums, {null_sums}))) as day_sums",
        f"transform({block_starts}, block -> coalesce(found[block].day_flags, 0)) as day_flags",
    )
    week_ends = f"sequence({_OVERLAP_DAYS}, {len(days) - 1}, {DAYS_PER_WEEK})"
    has_facts = _window_has_facts(
        f"day_flags[day div {BLOCK_DAYS}]", f"day % {BLOCK_DAYS}"
    )
    week_flags = f"aggregate(reverse({week_ends}), 0L, (flags, day) -> shiftleft(flags, 1) | bigint({has_facts}))"
    return with_columns_computed_once(
        concatenated,
        week_sums=expr(f"transform({week_ends}, day -> day_sums[day])"),
        week_flags=expr(week_flags),
    )


def slice_days(day_series: DataFrame, start: str, length: int) -> DataFrame:
    """Slice each series to ``length`` days (at most one block). ``start`` is a SQL expression for the zero-based index."""
    block_index = f"({start}) div {BLOCK_DAYS}"
    offset = f"({start}) % {BLOCK_DAYS}"
    next_block_flags = f"shiftleft(coalesce(get(day_flags, int({block_index}) + 1), 0), {BLOCK_DAYS} - {offset})"
    return with_columns_computed_once(
        day_series,
        kept_sums=expr(f"slice(day_sums, {start} + 1, {length})"),
        kept_flags=expr(
            f"shiftright(day_flags[{block_index}], {offset}) | {next_block_flags}"
        ),
    )


def trailing_sum_at(index: str) -> Column:
    """Return the click sum for the seven-day window ending at ``index`` in the output of ``slice_days``."""
    return expr(f"kept_sums[{index}]")


def has_facts_at(index: str) -> Column:
    """Return whether the seven-day window ending at ``index`` in the output of ``slice_days`` has facts."""
    return expr(_window_has_facts("kept_flags", index))


def _window_has_facts(flags: str, index: str) -> str:
    return f"(shiftright({flags}, {index}) & {_WINDOW_MASK}) != 0"
