"""Approximate market metrics computed from sketches and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    pmod,
    sequence,
    xxhash64,
)

from partpulse.operators.groups import with_group_totals
from partpulse.operators.partitions import checkpoint_with_small_scans
from partpulse.periods import HALF_YEAR, REPORT_DAYS, REPORT_WEEKS, Span
from partpulse.plans.reports import daily_reports_spread_out, build_day_report_spine
from partpulse.sinks.scratch import resolve_output_folder
from partpulse.sinks.tables import Table
from partpulse.sources.schemas import FACTS, PAIR_KEYS, SCHEMAS
from partpulse.sources.warehouse import Warehouse

# 2^13 registers give a standard error of about 1.1% on distinct counts.
SKETCH_BITS = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
LEADING_PERCENT = 1
SAMPLE_TABLE = "sampled_facts"


def approx_active_products(
    spark: SparkSession, source: str, weeks: Span = REPORT_WEEKS
) -> DataFrame:
    """Estimate the number of distinct products clicked in the half year before each week, per manufacturer.

    A null ``mfr_name`` denotes the market total. Each manufacturer-week is aggregated into a HyperLogLog sketch,
    so only sketches are shuffled and merged.
    """
    facts = Warehouse(spark, source).reportable_facts(weeks.reaching(HALF_YEAR))
    weekly_sketches = facts.groupBy("week_ord", "mfr_name").agg(
        count("*").alias("fact_rows"),
        hll_sketch_agg(xxhash64(*PAIR_KEYS), SKETCH_BITS).alias("pairs"),
    )
    merge_aggs = [
        F.sum("fact_rows").alias("fact_rows"),
        hll_union_agg("pairs").alias("pairs"),
    ]
    with_market_totals = weekly_sketches.groupingSets(
        [["week_ord", "mfr_name"], ["week_ord"]], "week_ord", "mfr_name"
    ).agg(*merge_aggs)
    week = col("week_ord")
    report_weeks = sequence(
        greatest(week - HALF_YEAR.last, lit(weeks.first)),
        least(week - HALF_YEAR.first, lit(weeks.last)),
    )
    # Union the sketch with itself: a sketch's estimate can depend on insertion order, but a union's does not.
    estimate = hll_sketch_estimate(hll_union("pairs", "pairs"))
    return (
        with_market_totals.withColumn("week_ord", explode(report_weeks))
        .groupBy("week_ord", "mfr_name")
        .agg(*merge_aggs)
        .select("week_ord", "mfr_name", "fact_rows", estimate.alias("approx_pairs"))
    )


def approx_weekly_click_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate p50, p90 and p99 of weekly product clicks per manufacturer. A null ``mfr_name`` is the whole market."""
    facts = (
        Warehouse(spark, source).reportable_facts().filter(col("clicks").isNotNull())
    )
    weekly_clicks = facts.groupBy(*PAIR_KEYS, "week_ord").agg(
        F.sum("clicks").alias("clicks")
    )
    summaries = weekly_clicks.rollup("mfr_name").agg(
        count("*").alias("pair_weeks"),
        percentile_approx("clicks", list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    quantile_columns = (
        col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return summaries.select("mfr_name", "pair_weeks", *quantile_columns)


def approx_leading_products(
    spark: SparkSession, source: str, percent: int = LEADING_PERCENT
) -> DataFrame:
    """Return products that account for at least ``percent`` percent of their manufacturer's clicks.

    An estimate would suffice, but per-product sums are already partially aggregated before the shuffle, so exact
    totals are used.
    """
    totals = (
        Warehouse(spark, source)
        .reportable_facts()
        .groupBy(*PAIR_KEYS)
        .agg(F.sum("clicks").alias("approx_clicks"))
    )
    product_clicks = col("approx_clicks").cast("decimal(20)")
    mfr_clicks = col("mfr_clicks").cast("decimal(20)")
    return (
        with_group_totals(totals, "mfr_name", mfr_clicks="approx_clicks")
        .filter((mfr_clicks > 0) & (product_clicks * 100 >= mfr_clicks * percent))
        .select(*PAIR_KEYS, "mfr_clicks", "approx_clicks")
    )


def sampled_report_sizes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    days: Span = REPORT_DAYS,
    one_in: int = 10,
) -> DataFrame:
    """Estimate the row counts of a daily backfill from a stored sample of the products.

    Products are sampled by key hash, so the sample is deterministic and includes all facts of each sampled product.
    """
    warehouse = Warehouse(spark, source)
    sample_table = Table(
        resolve_output_folder(spark, output) / SAMPLE_TABLE, SCHEMAS[FACTS]
    )
    sample_table.replace(
        warehouse.facts.filter(pmod(xxhash64(*PAIR_KEYS), one_in) == 0)
    )
    keys = ["date_ord", "report"]
    reports = daily_reports_spread_out(sample_table.read(), warehouse.calendar, days)
    counts = checkpoint_with_small_scans(
        reports.groupBy(*keys).agg(count("*").alias("sample_rows"))
    )
    filled_counts = (
        build_day_report_spine(warehouse.calendar, days)
        .join(counts, keys, "left")
        .fillna(0)
    )
    return filled_counts.select(
        *keys, "sample_rows", (col("sample_rows") * one_in).alias("estimated_rows")
    )
