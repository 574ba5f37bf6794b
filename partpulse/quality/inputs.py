"""Data quality checks on the calendar and fact tables. Run them before relying on a report or starting a backfill."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    sort_array,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from partpulse.functions.columns import conform_to_schema, explode_records, record
from partpulse.functions.names import verdict
from partpulse.functions.times import utc_date
from partpulse.operators import series
from partpulse.operators.partitions import checkpoint_with_small_scans, spread_out
from partpulse.periods import DAYS_PER_WEEK, HALF_YEAR, REPORT_DAYS, REPORT_WEEKS, Span
from partpulse.plans.rules import RULES
from partpulse.sources.schemas import DAY_PAIR_KEYS, PAIR_KEYS
from partpulse.sources.warehouse import Warehouse

# A day's baseline volume is the median for the same weekday over this many preceding weeks.
BASELINE_WEEKS = 5
LOW_VOLUME_RATIO = 0.5
HIGH_VOLUME_RATIO = 1.5
# The smallest absolute value that overflows the reports' decimal(8,4) columns.
PUBLISHED_LIMIT = 10_000


def calendar_validation(spark: SparkSession, source: str) -> DataFrame:
    """Return the start date, labels, validity and fact counts of each calendar week.

    A week is valid (``is_sound``) if it has seven consecutive dates and day ordinals, has a single label,
    and directly follows the previous week.
    """
    warehouse = Warehouse(spark, source)
    calendar = warehouse.calendar
    days = _count_rows_per_day(warehouse).withColumn(
        "ordinal_offset", col("date_ord") - unix_date("calendar_date")
    )
    weeks = days.groupBy("week_ord").agg(
        F.min(struct("calendar_date", "date_ord", "year", "week_desc")).alias("start"),
        count("*").cast("int").alias("calendar_days"),
        (datediff(F.max("calendar_date"), F.min("calendar_date")) + 1).alias(
            "days_spanned"
        ),
        (_is_constant("ordinal_offset") & _is_constant("week_desc")).alias(
            "is_uniform"
        ),
        count_if(col("fact_rows") > 0).cast("int").alias("fact_days"),
        F.sum("fact_rows").alias("fact_rows"),
    )
    previous_days = calendar.frame.select(
        struct("calendar_date", "date_ord", "week_ord").alias("eve")
    )
    is_contiguous = expr(
        "eve.date_ord + 1 <=> start.date_ord and eve.week_ord + 1 <=> week_ord"
    )
    is_first = col("week_ord") == calendar.extent("week_ord").first
    is_full_week = (col("calendar_days") == DAYS_PER_WEEK) & (
        col("days_spanned") == DAYS_PER_WEEK
    )
    return weeks.join(
        previous_days,
        expr("date_add(eve.calendar_date, 1) = start.calendar_date"),
        "left",
    ).select(
        "week_ord",
        col("start.calendar_date").alias("week_start"),
        "start.year",
        "start.week_desc",
        "calendar_days",
        (is_full_week & col("is_uniform") & (is_first | is_contiguous)).alias(
            "is_sound"
        ),
        "fact_days",
        "fact_rows",
    )


def as_of_window_coverage(
    spark: SparkSession, source: str, days: Span = REPORT_DAYS
) -> DataFrame:
    """Return the four report windows for each as-of day, flagging those that have facts for every day."""
    warehouse = Warehouse(spark, source)
    windows = []
    for rule in RULES:
        recent_days = DAYS_PER_WEEK * len(rule.recent)
        windows.append(
            _window_struct(
                f"{rule.report}_history",
                "week_ord",
                rule.history,
                DAYS_PER_WEEK * len(rule.history),
            )
        )
        windows.append(
            _window_struct(
                f"recent_{recent_days}d",
                "date_ord",
                Span(-recent_days, -1),
                recent_days,
            )
        )
    as_of_days = warehouse.calendar.frame.filter(days.holds("date_ord"))
    bounds = as_of_days.select("date_ord", "calendar_date", explode_records(*windows))
    # Key each day by both its day ordinal and its week ordinal so that the join stays an equi-join.
    loaded_days = _count_rows_per_day(warehouse).filter("fact_rows > 0")
    loaded_days = loaded_days.unpivot(
        "fact_rows", ["date_ord", "week_ord"], "unit", "ordinal"
    )
    return (
        bounds.withColumn("ordinal", explode(sequence("first_ord", "last_ord")))
        .join(broadcast(loaded_days), ["unit", "ordinal"], "left")
        .groupBy(
            "date_ord",
            "calendar_date",
            "window_name",
            "first_ord",
            "last_ord",
            "expected_days",
        )
        .agg(
            count("fact_rows").cast("int").alias("fact_days"),
            zeroifnull(F.sum("fact_rows")).alias("fact_rows"),
        )
        .withColumn("is_complete", col("fact_days") == col("expected_days"))
    )


def fact_quality_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count all fact rows by day and verdict: whether the reports use them and, if not, why."""
    warehouse = Warehouse(spark, source)
    is_late = datediff(utc_date("loaded_at"), "date_key") > 1
    keys = [*DAY_PAIR_KEYS, "clicks"]
    facts = spread_out(warehouse.facts.select(*keys, is_late.alias("is_late")), keys)
    distinct_facts = facts.groupBy(*keys).agg(
        count("*").alias("copies"), count_if("is_late").alias("late_copies")
    )
    copies = col("copies")
    return checkpoint_with_small_scans(
        warehouse.calendar.attach(distinct_facts, "left")
        .groupBy("date_key", verdict().alias("verdict"))
        .agg(
            F.sum(copies).alias("row_count"),
            F.sum(when(col("clicks").isNull(), copies).otherwise(0)).alias(
                "null_click_rows"
            ),
            F.sum(copies - 1).alias("repeated_rows"),
            F.sum("late_copies").alias("late_rows"),
            F.sum(copies * zeroifnull("clicks")).alias("total_clicks"),
        )
    )


def daily_volume_monitor(
    spark: SparkSession, source: str, days: Span = REPORT_DAYS
) -> DataFrame:
    """Detect missing, partial and duplicate loads by comparing daily row counts with a same-weekday baseline."""
    volumes = _count_rows_per_day(Warehouse(spark, source))
    # Fan out each day's row count to that day and to the same weekday in the following weeks.
    exploded = volumes.withColumn("age", explode(sequence(lit(0), lit(BASELINE_WEEKS))))
    age = col("age")
    rows_by_age = [
        F.sum(when(age == weeks, col("fact_rows")).otherwise(0))
        for weeks in range(BASELINE_WEEKS + 1)
    ]
    with_baseline = exploded.groupBy(
        (col("date_ord") + DAYS_PER_WEEK * age).alias("date_ord")
    ).agg(
        F.max(when(age == 0, col("calendar_date"))).alias("calendar_date"),
        rows_by_age[0].alias("fact_rows"),
        sort_array(array(*rows_by_age[1:]))[BASELINE_WEEKS // 2].alias("usual_rows"),
    )
    row_count = col("fact_rows")
    baseline = col("usual_rows")
    status = (
        when(row_count == 0, "missing")
        .when(row_count < LOW_VOLUME_RATIO * baseline, "low")
        .when(row_count > HIGH_VOLUME_RATIO * baseline, "high")
        .otherwise("ok")
    )
    return with_baseline.filter(
        days.holds("date_ord") & col("calendar_date").isNotNull()
    ).withColumn("status", status)


def report_range_check(
    spark: SparkSession, source: str, weeks: Span = REPORT_WEEKS
) -> DataFrame:
    """Find products whose half-year mean or standard deviation would overflow a report column if reported."""
    windows = series.build_windows(Warehouse(spark, source).named_facts, weeks)
    # Prefiltering is safe because neither statistic can exceed the largest weekly sum.
    candidates = series.with_baseline(
        windows.filter(series.max_abs_clicks() >= PUBLISHED_LIMIT), HALF_YEAR
    )
    at_risk = candidates.filter(
        greatest(F.abs("historic_mean"), "historic_stdev") >= PUBLISHED_LIMIT
    )
    return conform_to_schema(
        at_risk.groupBy(*PAIR_KEYS).agg(
            count("*").alias("weeks_at_risk"),
            F.min("week_ord").alias("first_week"),
            F.max("week_ord").alias("last_week"),
            F.max("historic_mean").alias("max_mean"),
            F.max("historic_stdev").alias("max_stdev"),
        ),
        "mfr_name string, part_number string, weeks_at_risk int, first_week int, last_week int, "
        "max_mean decimal(20,4), max_stdev decimal(20,4)",
    )


def _count_rows_per_day(warehouse: Warehouse) -> DataFrame:
    """Return every calendar day with its ``fact_rows`` count, scanning only the fact table's date column."""
    counts = warehouse.facts.groupBy("date_key").agg(count("*").alias("fact_rows"))
    return warehouse.calendar.frame.join(counts, "date_key", "left").fillna(
        0, "fact_rows"
    )


def _is_constant(column: str) -> Column:
    return F.min(column) == F.max(column)


def _window_struct(name: str, unit: str, offsets: Span, expected_days: int) -> Column:
    return record(
        window_name=lit(name),
        unit=lit(unit),
        first_ord=col(unit) + offsets.first,
        last_ord=col(unit) + offsets.last,
        expected_days=lit(expected_days),
    )
