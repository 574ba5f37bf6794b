"""Drill-downs for flagged products: catalog details, year-over-year comparisons and visitor breakdowns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    min_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from partpulse.operators import series
from partpulse.periods import (
    CLICK_LOG_REPORT_DATE,
    DAYS_PER_WEEK,
    HALF_YEAR,
    LAST_FOUR_WEEKS,
    REPORT_WEEK,
    Span,
)
from partpulse.plans.reports import (
    daily_reports,
    report_flag_aggregates,
    weekly_reports,
)
from partpulse.plans.rules import RULES, TRENDING, ReportRule
from partpulse.sources.catalog import get_latest_entries
from partpulse.sources.click_log import (
    count_daily_clicks,
    deduplicate_clicks,
    merge_click_facts,
)
from partpulse.sources.schemas import CATALOG, CLICK_LOG, PAIR_KEYS
from partpulse.sources.warehouse import Warehouse

WEEKS_PER_YEAR = 52


def flagged_pair_details(
    spark: SparkSession, source: str, week: int = REPORT_WEEK
) -> DataFrame:
    """Return each product in a week's reports with its catalog entry and 26 weekly click totals, oldest first."""
    warehouse = Warehouse(spark, source)
    flagged = (
        weekly_reports(warehouse.facts, warehouse.calendar, Span.at(week))
        .groupBy(*PAIR_KEYS, series.sums(HALF_YEAR).alias("weekly_clicks"))
        .agg(*report_flag_aggregates())
    )
    entries = get_latest_entries(warehouse.read(CATALOG), "category", "description")
    return flagged.join(entries, list(PAIR_KEYS), "left").select(
        *PAIR_KEYS,
        "is_underperforming",
        "is_trending",
        "product_id",
        "category",
        "description",
        "weekly_clicks",
    )


def year_over_year_check(
    spark: SparkSession, source: str, week: int = REPORT_WEEK
) -> DataFrame:
    """Compare each flagged product's recent clicks with the same weeks a year earlier to reveal seasonality."""

    def sum_year_ago_clicks(rule: ReportRule) -> Column:
        offsets = rule.recent.shift(-WEEKS_PER_YEAR)
        return when(
            rule.applies & (series.valued_weeks(offsets) > 0), series.total(offsets)
        )

    warehouse = Warehouse(spark, source)
    year_ago_offsets = LAST_FOUR_WEEKS.shift(-WEEKS_PER_YEAR)
    return (
        weekly_reports(
            warehouse.facts,
            warehouse.calendar,
            Span.at(week),
            also_see=year_ago_offsets,
        )
        .select(
            "report",
            *PAIR_KEYS,
            "recent_clicks",
            coalesce(*map(sum_year_ago_clicks, RULES)).alias("year_ago_clicks"),
        )
        .withColumn("year_ratio", try_divide("recent_clicks", "year_ago_clicks"))
    )


def trending_visitor_support(
    spark: SparkSession, source: str, as_of: dt.date = CLICK_LOG_REPORT_DATE
) -> DataFrame:
    """Count visitors per product trending in the click log and check if it still trends without its top visitor."""
    warehouse = Warehouse(spark, source)
    calendar = warehouse.calendar
    day = calendar.day_of(as_of)
    clicks = deduplicate_clicks(warehouse.read(CLICK_LOG), "visitor_id")
    facts = merge_click_facts(warehouse.facts, count_daily_clicks(clicks))
    trending = daily_reports(facts, calendar, Span.at(day), [TRENDING])

    recent_clicks = calendar.within(
        clicks, Span(day - DAYS_PER_WEEK, day - 1), "date_ord"
    )
    visitor_clicks = recent_clicks.groupBy(*PAIR_KEYS, "visitor_id").agg(
        count("*").alias("clicks")
    )
    click_count = col("clicks")
    has_visitor_id = col("visitor_id").isNotNull()
    visitor_stats = visitor_clicks.groupBy(*PAIR_KEYS).agg(
        count("visitor_id").alias("visitors"),
        F.sum(when(~has_visitor_id, click_count)).alias("anonymous_clicks"),
        min_by(
            "visitor_id", when(has_visitor_id, struct(-click_count, "visitor_id"))
        ).alias("top_visitor_id"),
        F.max(when(has_visitor_id, click_count)).alias("top_visitor_clicks"),
    )
    return trending.join(visitor_stats, list(PAIR_KEYS), "left").select(
        *PAIR_KEYS,
        col("recent_clicks").alias("clicks_this_week"),
        zeroifnull("visitors").alias("visitors"),
        zeroifnull("anonymous_clicks").alias("anonymous_clicks"),
        "top_visitor_id",
        zeroifnull("top_visitor_clicks").alias("top_visitor_clicks"),
        (col("margin") > zeroifnull("top_visitor_clicks")).alias("holds_without_top"),
    )
