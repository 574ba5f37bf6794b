"""Product rankings per manufacturer, per week and across the whole market."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from partpulse.functions.columns import conform_to_schema
from partpulse.operators import series
from partpulse.operators.groups import top_per_group
from partpulse.operators.ordering import Ordering
from partpulse.periods import (
    FOUR_WEEKS_BEFORE,
    HALF_YEAR,
    LAST_FOUR_WEEKS,
    REPORT_DATE,
    REPORT_WEEK,
    REPORT_WEEKS,
    Span,
)
from partpulse.plans.evidence import weekly_evidence
from partpulse.plans.reports import (
    daily_reports,
    report_flag_aggregates,
    weekly_reports,
)
from partpulse.plans.rules import TRENDING, UNDERPERFORMING, score_evidence
from partpulse.sources.schemas import PAIR_KEYS
from partpulse.sources.warehouse import Warehouse

# A product is in class A or B if the cumulative click share of higher-ranked products is below this percentage.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def trending_ranked_by_mfr(
    spark: SparkSession, source: str, as_of: dt.date = REPORT_DATE
) -> DataFrame:
    """Rank each manufacturer's trending products on ``as_of`` by their margin over the threshold."""
    warehouse = Warehouse(spark, source)
    calendar = warehouse.calendar
    trending = daily_reports(
        warehouse.facts, calendar, Span.at(calendar.day_of(as_of)), [TRENDING]
    )
    delta = col("margin")
    ordering = Ordering(by=[-delta, "part_number"], group=["mfr_name"])
    blocks = ordering.in_blocks(
        trending.select(*PAIR_KEYS, "recent_clicks", "margin", "confidence_met")
    )
    ranked = ordering.with_running_sums(
        blocks, mfr_rank=lit(1), deltas=delta
    ).withColumns(
        {
            "clicks_this_week": col("recent_clicks"),
            "delta_more_than_one_stddev": delta,
            "delta_share": delta.cast("double") / col("deltas_total").cast("double"),
        }
    )
    return conform_to_schema(
        ranked,
        "mfr_name string, part_number string, mfr_rank int, clicks_this_week bigint, "
        "delta_more_than_one_stddev decimal(20,4), delta_share double, confidence_met boolean",
    )


def underperforming_still_falling(
    spark: SparkSession, source: str, weeks: Span = REPORT_WEEKS, top: int = 100
) -> DataFrame:
    """Return each week's ``top`` underperforming products by shortfall, among those whose clicks are still falling."""
    warehouse = Warehouse(spark, source)
    declining_products = (
        weekly_reports(warehouse.facts, warehouse.calendar, weeks, [UNDERPERFORMING])
        .filter(col("recent_drop") > 0)
        .withColumn("shortfall", col("historic_mean") - col("recent_value"))
        .withColumnRenamed("recent_drop", "recent_drop_in_clicks")
    )
    return conform_to_schema(
        top_per_group(
            declining_products,
            ["week_ord"],
            [desc("shortfall"), *PAIR_KEYS],
            top,
            rank="week_rank",
        ),
        "week_ord int, mfr_name string, part_number string, week_rank int, shortfall decimal(20,4), "
        "recent_drop_in_clicks bigint, confidence_met boolean",
    )


def mfr_change_drivers(
    spark: SparkSession, source: str, week: int = REPORT_WEEK, top: int = 5
) -> DataFrame:
    """Return each manufacturer's ``top`` products by absolute click change between the last two four-week periods."""
    earlier_weeks = FOUR_WEEKS_BEFORE.shift(week)
    recent_weeks = LAST_FOUR_WEEKS.shift(week)
    changes = (
        Warehouse(spark, source)
        .reportable_facts(Span.covering(earlier_weeks, recent_weeks))
        .groupBy(*PAIR_KEYS)
        .agg(
            series.clicks_in(earlier_weeks).alias("earlier_clicks"),
            series.clicks_in(recent_weeks).alias("recent_clicks"),
        )
        .withColumn("click_change", col("recent_clicks") - col("earlier_clicks"))
        .filter(col("click_change") != 0)
    )
    top_movers = top_per_group(
        changes,
        ["mfr_name"],
        [F.abs("click_change").desc(), "part_number"],
        top,
        rank="mfr_rank",
    )
    totals = changes.groupBy("mfr_name").agg(F.sum("click_change").alias("mfr_change"))
    return top_movers.join(totals, "mfr_name").select(
        *PAIR_KEYS,
        "mfr_rank",
        "earlier_clicks",
        "recent_clicks",
        "click_change",
        "mfr_change",
    )


def flags_by_demand_class(
    spark: SparkSession, source: str, week: int = REPORT_WEEK
) -> DataFrame:
    """Rank products by half-year clicks, assign ABC demand classes and add the weekly report flags."""
    windows = series.build_windows(
        Warehouse(spark, source).reportable_facts, Span.at(week)
    )
    clicks = col("total_clicks")
    clicked_products = windows.withColumn(
        "total_clicks", series.total(HALF_YEAR)
    ).filter(clicks > 0)
    with_flags = (
        score_evidence(weekly_evidence(clicked_products))
        .groupBy(*PAIR_KEYS, clicks)
        .agg(*report_flag_aggregates())
    )

    ordering = Ordering(by=[-clicks, *PAIR_KEYS])
    blocks = ordering.in_blocks(with_flags)
    ranked = ordering.with_running_sums(
        blocks, demand_rank=lit(1), clicks_so_far=clicks
    )
    clicks_before = col("clicks_so_far") - clicks
    scaled_clicks_before = clicks_before.cast("decimal(20)") * 100
    market_clicks = col("clicks_so_far_total").cast("decimal(20)")
    demand_class = (
        when(scaled_clicks_before < market_clicks * CLASS_A_PERCENT, "A")
        .when(scaled_clicks_before < market_clicks * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.withColumns(
        {"clicks_before": clicks_before, "demand_class": demand_class}
    ).select(
        *PAIR_KEYS,
        "total_clicks",
        "demand_rank",
        "clicks_before",
        "demand_class",
        "is_underperforming",
        "is_trending",
    )
