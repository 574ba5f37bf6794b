"""Demand and reports rolled up by manufacturer, category and owner group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, zeroifnull

from partpulse.functions.columns import conform_to_schema, union_all
from partpulse.operators import series
from partpulse.operators.chains import resolve_chains
from partpulse.periods import HALF_YEAR, REPORT_WEEK, REPORT_WEEKS, Span
from partpulse.plans.evidence import weekly_evidence
from partpulse.plans.reports import weekly_reports_from_series
from partpulse.plans.rules import (
    RULES,
    TRENDING,
    is_above_threshold,
    select_report_rows,
)
from partpulse.sources.catalog import get_latest_entries
from partpulse.sources.schemas import CATALOG, MANUFACTURERS, PAIR_KEYS
from partpulse.sources.warehouse import Warehouse


def mfr_weekly_scorecard(
    spark: SparkSession, source: str, weeks: Span = REPORT_WEEKS
) -> DataFrame:
    """Count active products, clicks and report rows per week and manufacturer.

    A null ``mfr_name`` denotes the market total.
    """
    windows = series.build_windows(Warehouse(spark, source).reportable_facts, weeks)
    keys = ["week_ord", "mfr_name"]
    activity_aggs = {
        "active_pairs": count("*"),
        "last_week_clicks": F.sum(series.sum_at(HALF_YEAR.last)),
    }
    report_aggs = {f"{rule.report}_pairs": count_if(rule.applies) for rule in RULES}
    report_aggs |= {
        f"confident_{rule.report}": count_if(rule.applies & col("confidence_met"))
        for rule in RULES
    }
    agg_specs = [
        (windows.filter(series.active_weeks(HALF_YEAR) > 0), activity_aggs),
        (weekly_reports_from_series(windows), report_aggs),
    ]
    aggregated_dfs = (
        df.groupBy(*keys).agg(*(expr.alias(name) for name, expr in aggs.items()))
        for df, aggs in agg_specs
    )
    grouped = union_all(aggregated_dfs, fill_missing=True).groupingSets(
        [keys, ["week_ord"]], *keys
    )
    return grouped.agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in activity_aggs | report_aggs)
    )


def mfr_and_category_reports(
    spark: SparkSession, source: str, weeks: Span = REPORT_WEEKS
) -> DataFrame:
    """Build both weekly reports at the manufacturer and catalog category grains."""
    warehouse = Warehouse(spark, source)
    categories = get_latest_entries(warehouse.read(CATALOG), "category")

    def load_group_clicks(span: Span) -> DataFrame:
        product_series = series.collect(warehouse.reportable_facts(span), span).join(
            categories, list(PAIR_KEYS), "left"
        )
        grains = [col("mfr_name").alias("manufacturer"), "category"]
        series_by_grain = product_series.unpivot(
            ["week_sums", "week_flags"], grains, "grain", "group_name"
        )
        return series.explode_active_weeks(
            series_by_grain.filter(col("group_name").isNotNull()), span
        )

    return conform_to_schema(
        select_report_rows(
            weekly_evidence(
                series.build_windows(
                    load_group_clicks, weeks, keys=["grain", "group_name"]
                )
            )
        ),
        "grain string, group_name string, week_ord int, report string, historic_mean decimal(20,4), "
        "historic_stdev decimal(20,4), confidence int, recent_value decimal(20,4)",
    )


def owner_group_trending(
    spark: SparkSession, source: str, week: int = REPORT_WEEK
) -> DataFrame:
    """Apply the trending test to manufacturers grouped by ultimate parent. An ownership cycle uses its smallest ID."""
    warehouse = Warehouse(spark, source)
    manufacturers = warehouse.read(MANUFACTURERS)
    owners = resolve_chains(manufacturers, "mfr_id", "parent_mfr_id")
    members = manufacturers.join(owners, "mfr_id").select(
        "mfr_name", coalesce("end_id", "loop_id").alias("owner_id")
    )

    def load_member_clicks(weeks: Span) -> DataFrame:
        mfr_series = series.collect(
            warehouse.reportable_facts(weeks), weeks, keys=["mfr_name"]
        )
        return series.explode_active_weeks(mfr_series.join(members, "mfr_name"), weeks)

    windows = series.build_windows(load_member_clicks, Span.at(week), keys=["owner_id"])
    demand = series.with_baseline(windows, TRENDING.history)
    demand = demand.withColumn("clicks_this_week", series.sum_at(TRENDING.recent.last))
    owner_groups = (
        members.groupBy("owner_id")
        .agg(count("*").alias("members"))
        .join(demand, "owner_id", "left")
    )
    return conform_to_schema(
        owner_groups.withColumn(
            "is_trending", is_above_threshold(col("clicks_this_week"))
        ),
        "owner_id bigint, members bigint, historic_mean decimal(20,4), historic_stdev decimal(20,4), "
        "clicks_this_week bigint, is_trending boolean",
    )
