"""Report variants with alternative handling of missing weeks, market-wide changes, outliers and name spellings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    size,
    sort_array,
    sqrt,
    transform,
    when,
    zip_with,
)

from partpulse.functions.arrays import array_sum, nulls_as_zeros, twice_median
from partpulse.functions.columns import with_columns_computed_once, conform_to_schema
from partpulse.functions.names import NORMALIZED_PAIR, with_normalized_names
from partpulse.functions.statistics import sigma_clip, with_baseline
from partpulse.operators import series
from partpulse.periods import REPORT_DATE, REPORT_WEEK, REPORT_WEEKS, Span
from partpulse.plans.reports import daily_reports, weekly_reports_from_series
from partpulse.plans.rules import (
    MIN_REGULAR_WEEKS,
    HISTORY_OFFSET_COLUMNS,
    RECENT_OFFSET_COLUMNS,
    TRENDING,
    explode_rules,
    is_above_threshold,
)
from partpulse.sources.schemas import PAIR_KEYS
from partpulse.sources.warehouse import Warehouse

# A share must pass its threshold by this fraction of the mean, so that floating-point ties are not flagged.
SHARE_TOLERANCE = 1e-6
MEDIAN_DEVIATIONS = 3
CLIP_DEVIATIONS = 3


def zero_filled_reports(
    spark: SparkSession, source: str, week: int = REPORT_WEEK
) -> DataFrame:
    """Build both weekly reports with missing weeks zero-filled, so sparse and inactive products are evaluated."""
    warehouse = Warehouse(spark, source)

    def build_zero_filled_series(weeks: Span) -> DataFrame:
        series_df = series.collect(warehouse.reportable_facts(weeks), weeks)
        return series_df.withColumn("week_sums", nulls_as_zeros("week_sums"))

    return conform_to_schema(
        weekly_reports_from_series(
            series.slide_windows(build_zero_filled_series, Span.at(week))
        ).filter(col("active_weeks") > 0),
        "report string, mfr_name string, part_number string, active_weeks int, historic_mean decimal(20,4), "
        "historic_stdev decimal(20,4), recent_value decimal(20,4)",
    )


def market_adjusted_reports(
    spark: SparkSession, source: str, weeks: Span = REPORT_WEEKS
) -> DataFrame:
    """Build both weekly reports from each product's share of all clicks, so a holiday does not flag every product."""
    warehouse = Warehouse(spark, source)
    shares_df = series.slide_windows(
        lambda span: _market_shares(warehouse.reportable_facts(span), span), weeks
    )
    windows_df = (
        shares_df.select("*", explode_rules())
        .filter(
            (series.valued_weeks(RECENT_OFFSET_COLUMNS) > 0)
            & (series.valued_weeks(HISTORY_OFFSET_COLUMNS) > 0)
        )
        .withColumns(
            {
                "history": series.values(HISTORY_OFFSET_COLUMNS),
                "recent": series.values(RECENT_OFFSET_COLUMNS),
            }
        )
    )
    mean = col("mean_share")
    shift = col("direction") * (col("recent_share") - mean)
    shifted_df = with_columns_computed_once(
        windows_df, mean_share=_mean("history"), recent_share=_mean("recent")
    ).filter(shift > 0)
    squared_deviations = transform("history", lambda share: F.pow(share - mean, 2))
    return (
        with_columns_computed_once(
            shifted_df,
            stdev_share=sqrt(array_sum(squared_deviations, "double") / size("history")),
        )
        .filter(shift - col("stdev_share") > SHARE_TOLERANCE * F.abs(mean))
        .select(
            "report",
            "week_ord",
            *PAIR_KEYS,
            "mean_share",
            "stdev_share",
            "recent_share",
        )
    )


def median_based_trending(
    spark: SparkSession, source: str, weeks: Span = REPORT_WEEKS
) -> DataFrame:
    """Find weekly trending products by median and median absolute deviation (MAD), which are robust to past spikes."""
    windows_df = series.build_windows(Warehouse(spark, source).reportable_facts, weeks)
    regular_df = windows_df.filter(
        series.valued_weeks(TRENDING.history) >= MIN_REGULAR_WEEKS
    )
    sorted_history_df = with_columns_computed_once(
        regular_df,
        history=sort_array(series.values(TRENDING.history)),
        clicks_this_week=series.sum_at(TRENDING.recent.last),
    )
    # Scale the median by 2 and the MAD by 4 to keep both integers.
    median_x2 = col("median_halves")
    excess_x4 = 4 * col("clicks_this_week") - 2 * median_x2
    candidates_df = sorted_history_df.withColumn(
        "median_halves", twice_median("history")
    ).filter(excess_x4 > MEDIAN_DEVIATIONS * 4)
    abs_deviations_x2 = sort_array(
        transform("history", lambda clicks: F.abs(2 * clicks - median_x2))
    )
    mad_x4 = twice_median("distances")
    trending_df = with_columns_computed_once(
        candidates_df, distances=abs_deviations_x2
    ).filter(excess_x4 > MEDIAN_DEVIATIONS * mad_x4)
    stat_columns = {
        "median_clicks": median_x2.cast("decimal(20)") / 2,
        "median_deviation": mad_x4.cast("decimal(20)") / 4,
    }
    return conform_to_schema(
        trending_df.withColumns(stat_columns),
        "week_ord int, mfr_name string, part_number string, median_clicks decimal(20,2), "
        "median_deviation decimal(20,2), clicks_this_week bigint",
    )


def sigma_clipped_baseline(
    spark: SparkSession, source: str, week: int = REPORT_WEEK
) -> DataFrame:
    """Iteratively remove outlier weeks from each product's history and run the trending test against the result."""
    windows_df = series.build_windows(
        Warehouse(spark, source).reportable_facts, Span.at(week)
    )
    num_history_weeks = series.valued_weeks(TRENDING.history)
    history_df = windows_df.filter(num_history_weeks > 0).withColumn(
        "unclipped", series.values(TRENDING.history)
    )
    clipped_df = with_columns_computed_once(
        history_df, clipping=sigma_clip(col("unclipped"), CLIP_DEVIATIONS)
    )
    stat_columns = {
        "rounds": col("clipping.rounds"),
        "kept_weeks": size("history"),
        "removed_weeks": num_history_weeks - size("history"),
        "clipped_mean": col("historic_mean"),
        "clipped_stdev": col("historic_stdev"),
        "is_trending": is_above_threshold(series.sum_at(TRENDING.recent.last)),
    }
    return conform_to_schema(
        with_baseline(clipped_df, col("clipping.kept")).withColumns(stat_columns),
        "mfr_name string, part_number string, rounds int, kept_weeks int, removed_weeks int, "
        "clipped_mean decimal(20,4), clipped_stdev decimal(20,4), is_trending boolean",
    )


def normalized_name_trending(
    spark: SparkSession, source: str, as_of: dt.date = REPORT_DATE
) -> DataFrame:
    """Build the daily trending report, merging names that differ only in ASCII case or surrounding spaces."""

    def normalize_keys(df: DataFrame) -> DataFrame:
        return (
            with_normalized_names(df)
            .drop(*PAIR_KEYS)
            .withColumnsRenamed(dict(zip(NORMALIZED_PAIR, PAIR_KEYS, strict=True)))
        )

    warehouse = Warehouse(spark, source)
    calendar = warehouse.calendar
    trending_df = daily_reports(
        normalize_keys(warehouse.facts),
        calendar,
        Span.at(calendar.day_of(as_of)),
        [TRENDING],
    )
    spelling_counts_df = (
        normalize_keys(warehouse.facts.select(*PAIR_KEYS).distinct())
        .groupBy(*PAIR_KEYS)
        .agg(count("*").alias("spellings"))
    )
    column_renames = {
        "historic_mean": "historic_mean_clicks",
        "historic_stdev": "historic_std_dev",
        "recent_clicks": "clicks_this_week",
        "margin": "delta_more_than_one_stddev",
    }
    return conform_to_schema(
        trending_df.join(spelling_counts_df, list(PAIR_KEYS)).withColumnsRenamed(
            column_renames
        ),
        "mfr_name string, part_number string, historic_mean_clicks decimal(20,4), historic_std_dev decimal(20,4), "
        "confidence int, clicks_this_week bigint, delta_more_than_one_stddev decimal(20,4), confidence_met boolean, "
        "spellings int",
    )


def _market_shares(facts_df: DataFrame, weeks: Span) -> DataFrame:
    """Build per-product series whose ``week_sums`` hold shares of each week's market total instead of click sums."""
    totals_by_week = dict(facts_df.groupBy("week_ord").agg(F.sum("clicks")).collect())
    totals = lit([float(totals_by_week.get(week) or 0) for week in weeks])
    shares = zip_with(
        "week_sums", totals, lambda clicks, total: when(total > 0, clicks / total)
    )
    return series.collect(facts_df.fillna(0, "clicks"), weeks).withColumn(
        "week_sums", shares
    )


def _mean(values: str) -> Column:
    return array_sum(values, "double") / size(values)
