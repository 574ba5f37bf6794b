"""Streaming alerts for the click that takes a product over its trending threshold in the current week.

The state for each product is its hourly click counts for the week and the click that crossed the threshold. The
counts identify the hour of the crossing, which can only change when a click arrives for that hour or an earlier one.
Each micro-batch therefore reads the state and the clicks of the affected hours instead of scanning the whole week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    lit,
    map_values,
    pmod,
    unix_seconds,
)

from partpulse.functions.arrays import array_sum
from partpulse.functions.columns import with_columns_computed_once
from partpulse.functions.names import is_reportable
from partpulse.functions.times import utc_date
from partpulse.operators import series
from partpulse.operators.joins import narrow_to
from partpulse.operators.ordering import Ordering
from partpulse.periods import CLICK_LOG_WEEK, Span
from partpulse.plans.rules import MIN_REGULAR_WEEKS, TRENDING
from partpulse.sinks.scratch import eager_checkpoint, resolve_output_folder
from partpulse.sinks.tables import PartitionedTable, Table, VersionedTable
from partpulse.sources.schemas import CLICK_LOG, PAIR_KEYS
from partpulse.sources.warehouse import Warehouse
from partpulse.streaming.clicks import deduplicate_click_stream
from partpulse.streaming.runner import FILES_PER_BATCH, run_stream

ALERTS_TABLE = "threshold_alerts"

_THRESHOLDS_SCHEMA = "mfr_name string, part_number string, threshold decimal(20,4)"
_ALERTS_SCHEMA = f"{_THRESHOLDS_SCHEMA}, click_id bigint, crossed_at timestamp, clicks_this_week bigint, week_ord int"
_RUNNING_COUNTS_SCHEMA = f"{_THRESHOLDS_SCHEMA}, by_hour map<int, bigint>, crossing struct<click_id: bigint, crossed_at: timestamp>"
# Stored clicks are partitioned by batch and hour.
_CLICKS_SCHEMA = "mfr_name string, part_number string, click_id bigint, clicked_at timestamp, batch_hour bigint"
_HOURS_PER_BATCH = 1_000_000


def stream_threshold_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    week: int = CLICK_LOG_WEEK,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Alert on regular products as soon as their week-to-date clicks exceed their trending threshold.

    An alert is updated as more clicks arrive: its count grows, and a late click can move the crossing earlier.
    Thresholds are computed when the week's stream first starts and do not change on restart.
    """
    warehouse = Warehouse(spark, source)
    folder = resolve_output_folder(spark, output)
    state_folder = folder / f"_threshold_alerts_{week}"
    initial_state = VersionedTable(
        state_folder / "first_tallies", _RUNNING_COUNTS_SCHEMA
    )
    if not initial_state.current_version():
        initial_state.publish(
            trending_thresholds(warehouse, week).selectExpr(
                "*", "map() by_hour", "null crossing"
            )
        )
    # Batches alternate between two state tables, so a replayed batch can still read the previous batch's state.
    state_tables = [
        Table(state_folder / f"tallies_{i}", _RUNNING_COUNTS_SCHEMA) for i in range(2)
    ]
    click_table = PartitionedTable(
        state_folder / "clicks", _CLICKS_SCHEMA, "batch_hour"
    )
    alerts = PartitionedTable(folder / ALERTS_TABLE, _ALERTS_SCHEMA, "week_ord")
    dates = warehouse.calendar.dates("week_ord", Span.at(week))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        hour = pmod(floor(unix_seconds("clicked_at") / 3600), lit(_HOURS_PER_BATCH))
        clicks = batch.withColumn("hour", hour.cast("int"))
        offset = batch_id * _HOURS_PER_BATCH
        if hours := _collect_distinct_hours(clicks):
            click_table.replace_partitions(
                clicks.withColumn("batch_hour", hour + offset),
                [offset + h for h in hours],
            )
        old_state = state_tables[(batch_id - 1) % 2] if batch_id else initial_state
        new_state = state_tables[batch_id % 2]
        all_clicks = click_table.read().withColumn(
            "hour", col("batch_hour") % _HOURS_PER_BATCH
        )
        new_state.replace(
            _with_crossing_clicks(
                _update_running_counts(old_state.read(), clicks), all_clicks
            )
        )
        alert_updates = (
            new_state.read()
            .filter("crossing is not null")
            .join(clicks.select(*PAIR_KEYS).distinct(), list(PAIR_KEYS))
        )
        total = array_sum(map_values("by_hour")).alias("clicks_this_week")
        alerts.merge(
            alert_updates.select("*", "crossing.*", total, lit(week).alias("week_ord")),
            ["week_ord", *PAIR_KEYS],
        )

    click_log = warehouse.stream(CLICK_LOG, files_per_batch).filter(is_reportable())
    week_clicks = click_log.filter(utc_date("clicked_at").isin(dates))
    run_stream(
        deduplicate_click_stream(
            week_clicks.select(*PAIR_KEYS, "click_id", "clicked_at")
        ),
        state_folder,
        process_batch,
        poll_seconds,
    )
    return alerts.read().filter(col("week_ord") == week).drop("week_ord")


def trending_thresholds(warehouse: Warehouse, week: int) -> DataFrame:
    """Return the click count each regular product must exceed in ``week`` to appear in the next week's report."""
    windows = series.build_windows(
        warehouse.reportable_facts, Span.at(week + 1), TRENDING.history
    )
    regular_products = windows.filter(
        series.active_weeks(TRENDING.history) >= MIN_REGULAR_WEEKS
    )
    threshold = col("historic_mean") + col("historic_stdev")
    return (
        series.with_baseline(regular_products, TRENDING.history)
        .select(*PAIR_KEYS, threshold.alias("threshold"))
        .dropna()
    )


def _update_running_counts(running_counts: DataFrame, clicks: DataFrame) -> DataFrame:
    """Add new clicks to the running counts.

    Where a crossing is new or may have changed, also set its ``hour`` and its rank within that hour (``place``).
    """
    hourly_counts = clicks.groupBy(*PAIR_KEYS, "hour").count()
    increments = hourly_counts.groupBy(*PAIR_KEYS).agg(
        expr("map_from_entries(collect_list((hour, count))) as added")
    )
    by_hour_sql = "map_zip_with(by_hour, coalesce(added, map()), (hour, old, new) -> coalesce(old, 0) + coalesce(new, 0))"
    crossing_position_sql = """aggregate(
        array_sort(map_entries(by_hour)),
        (int(null) as hour, greatest(bigint(floor(threshold)) + 1, 1) as place),
        (at, own) -> case
            when at.hour is not null then at
            when at.place <= own.value then (own.key as hour, at.place as place)
            else (at.hour as hour, at.place - own.value as place) end)"""
    updated_counts = running_counts.join(
        increments, list(PAIR_KEYS), "left"
    ).withColumn("by_hour", expr(by_hour_sql))
    with_positions = with_columns_computed_once(
        updated_counts, at=expr(crossing_position_sql)
    )
    with_lookup_positions = with_positions.withColumn(
        "at", expr("if(array_min(map_keys(added)) <= at.hour, at, null)")
    )
    return eager_checkpoint(
        with_lookup_positions.select(*running_counts.columns, "at.*")
    )


def _with_crossing_clicks(running_counts: DataFrame, clicks: DataFrame) -> DataFrame:
    """Update ``crossing`` by looking up the click at each ``hour`` and rank (``place``)."""
    group_keys = [*PAIR_KEYS, "hour"]
    positions = running_counts.filter("hour is not null").select(*group_keys, "place")
    ordering = Ordering(by=["clicked_at", "click_id"], group=group_keys)
    candidates = narrow_to(
        clicks.filter(col("hour").isin(_collect_distinct_hours(positions))),
        positions.select(*group_keys),
    )
    ranked = ordering.with_running_sums(ordering.in_blocks(candidates), place=lit(1))
    crossings = ranked.join(positions, positions.columns).selectExpr(
        *PAIR_KEYS, "(click_id, clicked_at as crossed_at) as found"
    )
    return running_counts.join(crossings, list(PAIR_KEYS), "left").withColumn(
        "crossing", coalesce("found", "crossing")
    )


def _collect_distinct_hours(rows: DataFrame) -> list[int]:
    return [hour for (hour,) in rows.select("hour").distinct().collect()]
