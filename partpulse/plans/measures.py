"""Underlying report metrics for all products, whether or not they appear in a report."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from partpulse.functions.columns import conform_to_schema
from partpulse.functions.names import is_reportable
from partpulse.functions.statistics import rounded_ratio, with_mean_and_stdev
from partpulse.operators import series, trailing
from partpulse.operators.partitions import checkpoint_with_small_scans, spread_out
from partpulse.periods import (
    LAST_FOUR_WEEKS,
    REPORT_DATE,
    REPORT_WEEK,
    REPORT_WEEKS,
    Span,
)
from partpulse.plans.evidence import (
    RECENT_DAYS,
    single_day_evidence,
    history_evidence,
    weekly_evidence,
)
from partpulse.plans.rules import UNDERPERFORMING, score_evidence, with_confidence
from partpulse.sources.schemas import PAIR_KEYS
from partpulse.sources.warehouse import Warehouse


def weekly_pair_clicks(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate clicks, active days and fact row counts for each product and week with facts."""
    # Count days with a bitmask to avoid the extra shuffle of a distinct count.
    active_days = expr("bit_count(bit_or(shiftleft(1L, pmod(date_ord, 64))))")
    return (
        Warehouse(spark, source)
        .reportable_facts()
        .groupBy(*PAIR_KEYS, "week_ord")
        .agg(
            F.sum("clicks").alias("clicks_per_week"),
            active_days.alias("active_days"),
            count("*").alias("fact_rows"),
        )
    )


def rolling_7d_clicks(spark: SparkSession, source: str) -> DataFrame:
    """Compute trailing seven-day clicks per product and calendar day, dropping windows with no facts."""
    warehouse = Warehouse(spark, source)
    days = warehouse.calendar.extent("date_ord")
    blocks = checkpoint_with_small_scans(
        trailing.build_blocks(
            spread_out(warehouse.reportable_facts()), days.first, PAIR_KEYS
        )
    )
    return trailing.explode_to_days(blocks, PAIR_KEYS).filter(
        warehouse.calendar.has("date_ord", days)
    )


def history_baselines(
    spark: SparkSession, source: str, weeks: Span = REPORT_WEEKS
) -> DataFrame:
    """Compute the half-year mean, standard deviation and confidence per report, as-of week and product with history."""
    evidence = history_evidence(
        series.build_windows(Warehouse(spark, source).reportable_facts, weeks)
    ).filter("active_weeks > 0")
    return conform_to_schema(
        with_confidence(with_mean_and_stdev(evidence)),
        "report string, week_ord int, mfr_name string, part_number string, active_weeks int, "
        "historic_mean decimal(20,4), historic_stdev decimal(20,4), confidence int, confidence_met boolean",
    )


def recent_buckets_28d(
    spark: SparkSession, source: str, as_of: dt.date = REPORT_DATE
) -> DataFrame:
    """Sum each product's last 28 days into four seven-day buckets, oldest first, with their mean and drop in clicks."""
    warehouse = Warehouse(spark, source)
    calendar = warehouse.calendar
    day = calendar.day_of(as_of)
    facts = calendar.within(
        warehouse.facts.filter(is_reportable()),
        Span(day - RECENT_DAYS, day - 1),
        "date_ord",
    )
    return _bucket_metrics(single_day_evidence(facts, calendar, day, [UNDERPERFORMING]))


def recent_calendar_weeks(
    spark: SparkSession, source: str, week: int = REPORT_WEEK
) -> DataFrame:
    """Pivot each product's last four calendar weeks into columns, oldest first, with their mean and drop in clicks."""
    weekly_series = series.build_windows(
        Warehouse(spark, source).reportable_facts, Span.at(week), LAST_FOUR_WEEKS
    )
    return _bucket_metrics(
        weekly_evidence(
            weekly_series, [replace(UNDERPERFORMING, history=LAST_FOUR_WEEKS)]
        )
    )


def pair_scores_day(
    spark: SparkSession, source: str, as_of: dt.date = REPORT_DATE
) -> DataFrame:
    """Return the z-score and reason for inclusion or exclusion in each daily report, for every product ever clicked."""
    warehouse = Warehouse(spark, source)
    evidence = single_day_evidence(
        warehouse.reportable_facts(),
        warehouse.calendar,
        warehouse.calendar.day_of(as_of),
    )
    outcome = (
        when(col("historic_mean").isNull(), "no_history")
        .when(col("recent_value").isNull(), "no_recent")
        .when(col("margin") > 0, "listed")
        .otherwise("not_listed")
    )
    z_score = expr(
        "try_divide(double(recent_value - historic_mean), double(historic_stdev))"
    )
    return score_evidence(evidence).select(
        "report", *PAIR_KEYS, outcome.alias("outcome"), z_score.alias("z_score")
    )


def _bucket_metrics(evidence: DataFrame) -> DataFrame:
    return conform_to_schema(
        evidence.withColumn(
            "recent_mean", rounded_ratio("recent_clicks", "recent_periods")
        ),
        "mfr_name string, part_number string, bucket_0 bigint, bucket_1 bigint, bucket_2 bigint, bucket_3 bigint, "
        "active_buckets int, recent_mean decimal(20,4), recent_drop bigint",
    )
