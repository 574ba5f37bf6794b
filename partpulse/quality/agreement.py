"""Reconcile the daily reports with the weekly ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from partpulse.operators.partitions import spread_out, estimate_num_partitions
from partpulse.periods import DAYS_PER_WEEK, REPORT_DAYS, Span
from partpulse.plans.reports import daily_and_weekly_reports, build_day_report_spine
from partpulse.sources.schemas import PAIR_KEYS
from partpulse.sources.warehouse import Warehouse

# A pair's report membership for a week is a bitmask: one bit per daily report, plus this bit for the weekly report.
_WEEKLY_BIT = DAYS_PER_WEEK
_DAY_BIT = f"pmod(date_ord, {DAYS_PER_WEEK})"


def daily_weekly_agreement(
    spark: SparkSession, source: str, days: Span = REPORT_DAYS
) -> DataFrame:
    """Count the pairs in only the daily report, only that week's report, or both, per as-of day and report.

    The two match on the first day of a week, except for path-like manufacturer names, which only the weekly
    underperforming report includes.
    """
    warehouse = Warehouse(spark, source)
    facts = warehouse.facts
    calendar = warehouse.calendar
    keys = ["week_ord", "report", *PAIR_KEYS]
    daily, weekly = daily_and_weekly_reports(facts, calendar, days)
    report_rows = daily.selectExpr(*keys, f"{_DAY_BIT} as bit").union(
        weekly.selectExpr(*keys, f"{_WEEKLY_BIT} as bit")
    )
    # The report rows come from a checkpoint, so the partition count must be estimated from the facts.
    bitmask_counts = (
        spread_out(report_rows, width=estimate_num_partitions(facts))
        .groupBy(*keys)
        .agg(expr("bit_or(shiftleft(1, bit)) as pattern"))
        .groupBy("week_ord", "report", "pattern")
        .agg(count("*").alias("pairs"))
    )
    in_daily = expr(f"getbit(pattern, {_DAY_BIT}) = 1")
    in_weekly = expr(f"getbit(pattern, {_WEEKLY_BIT}) = 1")
    conditions = {
        "in_both": in_daily & in_weekly,
        "only_daily": in_daily & ~in_weekly,
        "only_weekly": ~in_daily & in_weekly,
    }
    return (
        build_day_report_spine(calendar, days)
        .join(bitmask_counts, ["week_ord", "report"], "left")
        .groupBy("date_ord", "report", "week_ord")
        .agg(
            *(
                F.sum(when(condition, col("pairs")).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
