"""Calibration of the report rules: backtests, parameter sweeps and significance tests."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from decimal import Decimal
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, greatest, lit

from partpulse.functions.columns import (
    with_columns_computed_once,
    explode_records,
    record,
)
from partpulse.functions.statistics import poisson_at_least
from partpulse.operators import series
from partpulse.operators.ordering import Ordering
from partpulse.periods import (
    BACKTEST_WEEKS,
    NEXT_FOUR_WEEKS,
    REPORT_WEEK,
    REPORT_WEEKS,
    Span,
)
from partpulse.plans.reports import weekly_reports, weekly_reports_from_series
from partpulse.plans.rules import (
    RULES,
    TRENDING,
    margin,
    shift_persisted,
    required_week_offsets,
)
from partpulse.sources.schemas import PAIR_KEYS
from partpulse.sources.warehouse import Warehouse

LOOKBACKS = (8, 13, 26)
MULTIPLIERS = (Decimal("0.5"), Decimal("1.0"), Decimal("1.5"), Decimal("2.0"))
MIN_P_VALUE = 1e-9


def trend_follow_through(
    spark: SparkSession, source: str, weeks: Span = BACKTEST_WEEKS
) -> DataFrame:
    """Backtest how often a reported shift persisted over the next four weeks, by report and confidence."""
    warehouse = Warehouse(spark, source)
    return (
        weekly_reports(
            warehouse.facts, warehouse.calendar, weeks, also_see=NEXT_FOUR_WEEKS
        )
        .groupBy("report", "confidence")
        .agg(
            count("*").alias("listed_rows"),
            count_if(shift_persisted()).alias("held_rows"),
            count_if(series.active_weeks(NEXT_FOUR_WEEKS) == 0).alias("silent_rows"),
        )
        .withColumn("held_share", col("held_rows") / col("listed_rows"))
    )


def rule_parameter_sweep(
    spark: SparkSession,
    source: str,
    weeks: Span = REPORT_WEEKS,
    lookbacks: Sequence[int] = LOOKBACKS,
    multipliers: Sequence[Decimal] = MULTIPLIERS,
) -> DataFrame:
    """Compute weekly report sizes for each lookback and standard deviation multiplier in a single scan."""
    rule_lookbacks = list(product(RULES, lookbacks))
    rules = [
        replace(rule, history=Span(-lookback, rule.history.last))
        for rule, lookback in rule_lookbacks
    ]
    windows = series.build_windows(
        Warehouse(spark, source).named_facts, weeks, required_week_offsets(rules)
    )
    # The smallest multiplier selects a superset of the rows selected by any larger one.
    threshold_checks = (
        record(multiplier=lit(multiplier), passes=margin(multiplier) > 0)
        for multiplier in multipliers
    )
    keys = ["report", "lookback", "multiplier"]
    counts = (
        weekly_reports_from_series(windows, rules, min(multipliers))
        .select(
            *PAIR_KEYS,
            "report",
            F.abs("history_first").alias("lookback"),
            "confidence_met",
            explode_records(*threshold_checks),
        )
        .filter("passes")
        .groupBy(*PAIR_KEYS, *keys)
        .agg(
            count("*").alias("listed_rows"),
            count_if("confidence_met").alias("confident_rows"),
        )
        .groupBy(*keys)
        .agg(
            F.sum("listed_rows").alias("listed_rows"),
            F.sum("confident_rows").alias("confident_rows"),
            count("*").alias("distinct_pairs"),
        )
    )
    param_grid = (
        spark.range(1, numPartitions=1)
        .select(
            explode_records(
                *(
                    record(report=lit(rule.report), lookback=lit(lookback))
                    for rule, lookback in rule_lookbacks
                )
            )
        )
        .withColumn("multiplier", explode(lit(list(multipliers))))
    )
    return param_grid.join(counts, keys, "left").fillna(0)


def trending_significance(
    spark: SparkSession, source: str, week: int = REPORT_WEEK
) -> DataFrame:
    """Test each product's clicks last week against its historical mean with a one-sided Poisson test.

    ``q_value`` is ``p_value`` after Benjamini-Hochberg correction for multiple testing across all products.
    """
    history = TRENDING.history.shift(week)
    last_week = TRENDING.recent.shift(week)
    product_clicks = (
        Warehouse(spark, source)
        .reportable_facts(Span.covering(history, last_week))
        .groupBy(*PAIR_KEYS)
        .agg(
            (series.clicks_in(history) / len(history)).alias("expected_clicks"),
            series.clicks_in(last_week).alias("clicks_this_week"),
        )
        .filter(col("expected_clicks") > 0)
    )
    p_value = poisson_at_least(col("clicks_this_week"), col("expected_clicks"))
    ordering = Ordering(by=["p_value", *PAIR_KEYS])
    blocks = ordering.in_blocks(
        with_columns_computed_once(
            product_clicks, p_value=greatest(p_value, lit(MIN_P_VALUE))
        )
    )
    ranked = ordering.with_running_sums(blocks, place=lit(1))
    adjusted_p_value = col("p_value") * (col("place_total") / col("place"))
    return ordering.with_least_from_here(ranked, "q_value", adjusted_p_value).select(
        *PAIR_KEYS, "expected_clicks", "clicks_this_week", "p_value", "q_value"
    )
