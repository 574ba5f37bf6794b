"""Rebuild the daily reports as of each morning and compare them with their final versions.

A fact loaded the night after its event date is visible to every report that could use it. A product's
point-in-time data therefore differs from its final data only by late-arriving rows, and changes only on
the mornings when they arrive. The days between two arrivals share one *snapshot* of the product, and each
snapshot is evaluated as a separate product. This replays any number of as-of days in one pass over the facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    datediff,
    expr,
    lag,
    lead,
    sort_array,
    struct,
    when,
)

from partpulse.functions.columns import union_all
from partpulse.functions.names import is_reportable, with_encoded_manufacturers
from partpulse.functions.times import first_report_date
from partpulse.operators import trailing
from partpulse.operators.partitions import checkpoint_with_small_scans, spread_out
from partpulse.periods import DAYS_PER_WEEK, LOOKBACK_DAYS, REPORT_DAYS, Span
from partpulse.plans.evidence import (
    build_day_blocks,
    split_day_range,
    evidence_from_blocks,
)
from partpulse.plans.reports import build_day_report_spine
from partpulse.plans.rules import UNDERPERFORMING, select_report_rows
from partpulse.sources.calendar import Calendar
from partpulse.sources.schemas import PAIR_KEYS, PART_FIRST_KEYS
from partpulse.sources.warehouse import Warehouse


def late_rows_report_drift(
    spark: SparkSession, source: str, days: Span = REPORT_DAYS
) -> DataFrame:
    """Count the reported pairs that late-arriving facts added, removed or changed, per as-of day and report."""
    warehouse = Warehouse(spark, source)
    calendar = warehouse.calendar
    # Pairs are only counted, so after the name filter any encoding that keeps them distinct is safe.
    facts = with_encoded_manufacturers(warehouse.facts.filter(is_reportable()))
    rows = union_all(
        preliminary_and_final_reports(facts, calendar, chunk)
        for chunk in split_day_range(calendar, days)
    )
    recent_drop = when(UNDERPERFORMING.applies, col("recent_drop")).alias("recent_drop")
    metrics = struct(
        "historic_mean", "historic_stdev", "confidence", "recent_value", recent_drop
    )
    # A final row's preliminary version, if any, is the row itself or the preceding row, from that day's snapshot.
    key_window = Window.partitionBy(*PART_FIRST_KEYS, "date_ord", "report").orderBy(
        "is_final"
    )
    preliminary = when(col("is_known") & col("is_final"), metrics).otherwise(
        lag(metrics).over(key_window)
    )
    matched_count = count("differs")
    counts = checkpoint_with_small_scans(
        rows.withColumn("differs", preliminary != metrics)
        .groupBy("date_ord", "report")
        .agg(
            matched_count.alias("in_both"),
            (count_if("is_known") - matched_count).alias("only_known"),
            (count_if("is_final") - matched_count).alias("only_final"),
            count_if("differs").alias("changed"),
        )
    )
    return (
        build_day_report_spine(calendar, days)
        .drop("week_ord")
        .join(counts, ["date_ord", "report"], "left")
        .fillna(0)
    )


def preliminary_and_final_reports(
    facts: DataFrame, calendar: Calendar, days: Span
) -> DataFrame:
    """Build the daily report rows for one chunk from ``split_day_range``.

    Each row is flagged as preliminary (``is_known`` on its as-of morning), final (``is_final``), or both.
    """
    with_delay = facts.filter(is_reportable()).withColumn(
        "delay", datediff(first_report_date(), "date_key")
    )
    # The first as-of day on which the fact is visible. On-time facts count as visible from the start of the range.
    arrival = expr(
        f"if(delay <= 1, {days.first}, least(greatest(date_ord + delay, {days.first}), {days.last + 1}))"
    )
    # Consecutive facts usually share a date and delay, so these columns compress better when adjacent.
    by_pair = spread_out(with_delay.select("date_key", "delay", *PAIR_KEYS, "clicks"))
    arrivals = build_day_blocks(
        by_pair, calendar, days, extra_keys=[arrival.alias("arrival")]
    )

    evidence = evidence_from_blocks(
        build_snapshot_blocks(arrivals),
        calendar,
        days,
        extra_keys=["view_start", "view_end"],
    )
    is_final = col("view_end").isNull()
    is_known = col("date_ord") >= col("view_start")
    # The day filter implies the week filter, but the week filter prunes rows before weekly history is summed.
    week_in_snapshot = expr(
        f"week_start + {DAYS_PER_WEEK} > view_start and week_start < view_end"
    )
    day_in_snapshot = is_known & (col("date_ord") < col("view_end"))
    filtered_evidence = evidence.filter(is_final | week_in_snapshot).filter(
        is_final | day_in_snapshot
    )
    return select_report_rows(filtered_evidence).withColumns(
        {"is_known": is_known, "is_final": is_final}
    )


def build_snapshot_blocks(arrivals: DataFrame) -> DataFrame:
    """Build each snapshot's blocks as of ``view_start``. ``view_end`` is exclusive, and null for the final snapshot.

    Block sums are cumulative across arrivals, so a snapshot has only one row per block that it needs.
    """
    block_window = Window.partitionBy(*PART_FIRST_KEYS, "block").orderBy("arrival")
    snapshot_starts = sort_array(
        collect_set("arrival").over(Window.partitionBy(*PART_FIRST_KEYS))
    )
    start_pos, next_pos = (
        f"int(array_position(starts, {column}))"
        for column in ("arrival", "next_arrival")
    )
    return (
        trailing.accumulate_blocks(arrivals, block_window)
        .withColumns(
            {
                "next_arrival": lead("arrival").over(block_window),
                "starts": snapshot_starts,
            }
        )
        .selectExpr(
            "*",
            f"explode(sequence({start_pos}, coalesce({next_pos} - 1, size(starts)))) as place",
        )
        .selectExpr(
            "*", "starts[place - 1] as view_start", "get(starts, place) as view_end"
        )
        .filter(
            f"view_end is null or block between view_start - {trailing.BLOCK_DAYS + LOOKBACK_DAYS} and view_end"
        )
    )
