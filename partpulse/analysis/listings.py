"""Track how products enter, stay in and leave the reports over time.

Window partitions and collected lists are bounded in size: each holds a single product's report rows, at most
one per report and as-of day, regardless of how many facts the product has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    count,
    lag,
    lead,
    lit,
    max_by,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from partpulse.functions.columns import conform_to_schema, explode_records, record
from partpulse.operators.partitions import checkpoint_with_small_scans
from partpulse.periods import REPORT_DAYS, REPORT_WEEKS, Span
from partpulse.plans.reports import daily_reports_spread_out, weekly_reports
from partpulse.plans.rules import RULES, TRENDING, UNDERPERFORMING
from partpulse.sources.schemas import PAIR_KEYS, PART_FIRST_KEYS
from partpulse.sources.warehouse import Warehouse

COOLDOWN_DAYS = 14


def flagged_in_both_reports(
    spark: SparkSession, source: str, days: Span = REPORT_DAYS
) -> DataFrame:
    """Return rebounding products: those flagged as both underperforming and trending on the same day."""
    # When a day has two rows, the underperforming row sorts first, so lead() returns the trending row.
    window_spec = Window.partitionBy(*PART_FIRST_KEYS).orderBy("date_ord", "direction")
    with_next_row = _build_daily_reports(spark, source, days).select(
        "date_ord",
        *PAIR_KEYS,
        col("recent_value").alias("recent_mean_clicks_per_week"),
        col("recent_drop").alias("recent_drop_in_clicks"),
        lead("date_ord").over(window_spec).alias("next_listed"),
        lead("recent_clicks").over(window_spec).alias("clicks_this_week"),
        lead("margin").over(window_spec).alias("delta_more_than_one_stddev"),
        (col("confidence_met") & lead("confidence_met").over(window_spec)).alias(
            "both_confident"
        ),
    )
    return conform_to_schema(
        checkpoint_with_small_scans(with_next_row.filter("next_listed = date_ord")),
        "date_ord int, mfr_name string, part_number string, recent_mean_clicks_per_week decimal(20,4), "
        "recent_drop_in_clicks bigint, clicks_this_week bigint, delta_more_than_one_stddev decimal(20,4), "
        "both_confident boolean",
    )


def daily_report_changes(
    spark: SparkSession, source: str, days: Span = REPORT_DAYS
) -> DataFrame:
    """Build a change feed of the products that entered or left each daily report since the previous day."""
    day = col("date_ord")
    window_spec = Window.partitionBy(*PART_FIRST_KEYS, "report").orderBy("date_ord")
    boundaries = _build_daily_reports(spark, source, days).select(
        "report",
        *PAIR_KEYS,
        "confidence",
        when(~lag(day).over(window_spec).eqNullSafe(day - 1), day).alias("entered"),
        when(~lead(day).over(window_spec).eqNullSafe(day + 1), day + 1).alias("left"),
    )
    changes = boundaries.unpivot(
        ["report", *PAIR_KEYS, "confidence"], ["entered", "left"], "change", "date_ord"
    )
    changes_in_range = changes.filter(day.between(days.first + 1, days.last))
    return checkpoint_with_small_scans(
        changes_in_range.select(
            "report", "date_ord", *PAIR_KEYS, "change", "confidence"
        )
    )


def alerts_with_cooldown(
    spark: SparkSession,
    source: str,
    days: Span = REPORT_DAYS,
    cooldown_days: int = COOLDOWN_DAYS,
) -> DataFrame:
    """Build alerts from high-confidence daily rows, suppressing repeats per product and report during the cooldown."""

    def append_unless_suppressed(acc: Column, day: Column) -> Column:
        is_suppressed = day < try_element_at(acc, lit(-1)) + cooldown_days
        return when(is_suppressed, acc).otherwise(concat(acc, array(day)))

    confident_groups = (
        _build_daily_reports(spark, source, days)
        .filter("confidence_met")
        .groupBy(*PART_FIRST_KEYS, "report")
    )
    days_per_pair = confident_groups.agg(
        sort_array(collect_list("date_ord")).alias("listed_days")
    )
    alert_days = aggregate(
        "listed_days", array().cast("array<int>"), append_unless_suppressed
    )
    alert_day = col("date_ord")
    suppressed_days = F.filter(
        "listed_days", lambda day: (day > alert_day) & (day < alert_day + cooldown_days)
    )
    alerts = days_per_pair.select(
        "*", posexplode(alert_days).alias("place", "date_ord")
    ).select(
        "report",
        *PAIR_KEYS,
        "date_ord",
        (col("place") + 1).alias("alert_no"),
        size(suppressed_days).alias("suppressed"),
    )
    return checkpoint_with_small_scans(alerts)


def flag_episodes(
    spark: SparkSession, source: str, weeks: Span = REPORT_WEEKS
) -> DataFrame:
    """Return each run of consecutive weeks in which a report flagged a product, with its peak-margin week."""
    week = col("week_ord")
    window_spec = Window.partitionBy(*PART_FIRST_KEYS, "report").orderBy("week_ord")
    # Gaps and islands: week minus row number is constant within a run of consecutive weeks.
    with_episode_id = _build_weekly_reports(spark, source, weeks).withColumn(
        "episode", week - row_number().over(window_spec)
    )
    episodes = with_episode_id.groupBy(*PAIR_KEYS, "report", "episode").agg(
        F.min(week).alias("first_week"),
        F.max(week).alias("last_week"),
        count("*").alias("weeks"),
        max_by(week, struct("margin", -week)).alias("peak_week"),
        F.max("margin").alias("peak_margin"),
        (F.max(week) == weeks.last).alias("is_open"),
    )
    return conform_to_schema(
        episodes,
        "report string, mfr_name string, part_number string, first_week int, last_week int, weeks int, "
        "peak_week int, peak_margin decimal(20,4), is_open boolean",
    )


def weekly_status_transitions(
    spark: SparkSession, source: str, weeks: Span = REPORT_WEEKS
) -> DataFrame:
    """Count week-over-week product transitions between the statuses trending, underperforming, both and none."""

    def derive_status(is_before: bool) -> Column:
        direction = when(col("is_before") == is_before, col("direction"))
        return (
            when(count(direction) == len(RULES), "both")
            .when(F.max(direction) == TRENDING.direction, TRENDING.report)
            .when(F.max(direction) == UNDERPERFORMING.direction, UNDERPERFORMING.report)
            .otherwise("none")
        )

    # Each report row contributes to its own week's to_status and the next week's from_status.
    week = col("week_ord")
    endpoints = explode_records(
        record(week_ord=week, is_before=lit(False)),
        record(week_ord=week + 1, is_before=lit(True)),
    )
    return (
        _build_weekly_reports(spark, source, weeks)
        .select(*PAIR_KEYS, "direction", endpoints)
        .filter(week.between(weeks.first + 1, weeks.last))
        .groupBy(*PAIR_KEYS, "week_ord")
        .agg(
            derive_status(True).alias("from_status"),
            derive_status(False).alias("to_status"),
        )
        .groupBy("week_ord", "from_status", "to_status")
        .agg(count("*").alias("pairs"))
    )


def _build_daily_reports(spark: SparkSession, source: str, days: Span) -> DataFrame:
    warehouse = Warehouse(spark, source)
    return daily_reports_spread_out(warehouse.facts, warehouse.calendar, days)


def _build_weekly_reports(spark: SparkSession, source: str, weeks: Span) -> DataFrame:
    warehouse = Warehouse(spark, source)
    return weekly_reports(warehouse.facts, warehouse.calendar, weeks)
