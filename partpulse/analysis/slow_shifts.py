"""Detect demand changes that are too gradual or too old for the reports' rolling baseline.

All queries cover regular products only and treat a week without facts as zero clicks.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    greatest,
    inline,
    inline_outer,
    lit,
    transform,
    when,
)

from partpulse.functions.arrays import array_sum, let, nulls_as_zeros
from partpulse.functions.columns import (
    with_columns_computed_once,
    conform_to_schema,
    record,
)
from partpulse.functions.statistics import (
    exact_scaled_variance,
    exact_square,
    rounded_ratio,
    rounded_share,
    with_baseline,
)
from partpulse.operators import series
from partpulse.operators.segmentation import steady_segments
from partpulse.periods import HALF_YEAR, RECORDED_WEEKS, REPORT_WEEK, REPORT_WEEKS, Span
from partpulse.plans.rules import MIN_REGULAR_WEEKS
from partpulse.sources.schemas import PAIR_KEYS
from partpulse.sources.warehouse import Warehouse

ALARM_DEVIATIONS = 4
MIN_SEGMENT_WEEKS = 4
MIN_SPLIT_GAIN = Fraction(15, 100)

_SCORE_TYPE = "decimal(28,5)"


def demand_slopes(
    spark: SparkSession, source: str, week: int = REPORT_WEEK
) -> DataFrame:
    """Return the least-squares slope and R-squared of each regular product's weekly clicks over half a year."""
    weeks = HALF_YEAR.shift(week)
    num_weeks = len(weeks)
    # Center the time axis and measure it in half weeks, so the offsets are integers that sum to zero.
    time_sum_squares = sum((2 * i - (num_weeks - 1)) ** 2 for i in range(num_weeks))
    moments_df = with_columns_computed_once(
        _regular_series(Warehouse(spark, source), weeks, regular_in=weeks),
        moment=array_sum(
            transform(
                "weekly_clicks", lambda clicks, i: (2 * i - (num_weeks - 1)) * clicks
            )
        ),
        spread=exact_scaled_variance(col("weekly_clicks")),
    )
    fit_columns = {
        "slope": rounded_ratio("(2 * moment)", str(time_sum_squares)),
        "r_squared": rounded_share(
            exact_square(col("moment")), col("spread") * (time_sum_squares // num_weeks)
        ),
    }
    return conform_to_schema(
        moments_df.withColumns(fit_columns),
        "mfr_name string, part_number string, active_weeks int, slope decimal(20,4), r_squared decimal(5,4)",
    )


def cumulative_decline_alarms(
    spark: SparkSession, source: str, weeks: Span = REPORT_WEEKS
) -> DataFrame:
    """Return the weeks in which a product's cumulative shortfall against its baseline triggers an alarm.

    Uses a one-sided CUSUM chart with a weekly allowance of half a standard deviation. The baseline is the
    half year before the range, and the score resets after each alarm.
    """
    baseline_weeks = HALF_YEAR.shift(weeks.first)
    products_df = _regular_series(
        Warehouse(spark, source),
        Span.covering(baseline_weeks, weeks),
        regular_in=baseline_weeks,
    )
    stdev = col("historic_stdev")
    monitored_df = with_columns_computed_once(
        with_baseline(
            products_df, F.slice("weekly_clicks", 1, len(baseline_weeks))
        ).filter(stdev > 0),
        expected=(col("historic_mean") - stdev / 2).cast(_SCORE_TYPE),
        limit=(ALARM_DEVIATIONS * stdev).cast(_SCORE_TYPE),
    )
    zero = lit(0).cast(_SCORE_TYPE)

    def update_cusum(state: Column, clicks: Column) -> Column:
        def apply_control_limit(score: Column) -> Column:
            alarms = array_append(
                state.alarms, record(week_ord=state.week_ord, score=score)
            )
            reset_state = record(week_ord=state.week_ord + 1, score=zero, alarms=alarms)
            accumulated_state = record(
                week_ord=state.week_ord + 1, score=score, alarms=state.alarms
            )
            return when(score > col("limit"), reset_state).otherwise(accumulated_state)

        return let(
            greatest((state.score + col("expected") - clicks).cast(_SCORE_TYPE), zero),
            apply_control_limit,
        )

    empty_alarms = array().cast(f"array<struct<week_ord: int, score: {_SCORE_TYPE}>>")
    initial_state = record(week_ord=lit(weeks.first), score=zero, alarms=empty_alarms)
    final_state = aggregate(
        F.slice("weekly_clicks", len(baseline_weeks) + 1, len(weeks)),
        initial_state,
        update_cusum,
    )
    return conform_to_schema(
        monitored_df.select(*PAIR_KEYS, inline(final_state.alarms)),
        "mfr_name string, part_number string, week_ord int, score decimal(22,5)",
    )


def demand_change_points(
    spark: SparkSession, source: str, weeks: Span = RECORDED_WEEKS
) -> DataFrame:
    """Detect change points by splitting each regular product's weekly series into segments of steady demand."""
    products_df = _regular_series(Warehouse(spark, source), weeks, regular_in=weeks)
    segments = steady_segments("weekly_clicks", MIN_SEGMENT_WEEKS, MIN_SPLIT_GAIN)
    start, length = col("start"), col("length")
    return products_df.select("*", inline_outer(segments)).select(
        *PAIR_KEYS,
        (weeks.first + start).alias("first_week"),
        (weeks.first + start + length - 1).alias("last_week"),
        array_sum(F.slice("weekly_clicks", start + 1, length)).alias("total_clicks"),
    )


def _regular_series(warehouse: Warehouse, weeks: Span, regular_in: Span) -> DataFrame:
    """Return ``weekly_clicks`` over ``weeks`` for products with enough ``active_weeks`` in ``regular_in``."""
    active_weeks = series.count_distinct_periods("week_ord", regular_in).alias(
        "active_weeks"
    )
    products_df = series.pivot(
        warehouse.reportable_facts(weeks), weeks, extra=[active_weeks]
    )
    regular_df = products_df.filter(col("active_weeks") >= MIN_REGULAR_WEEKS)
    return regular_df.select(
        *PAIR_KEYS, "active_weeks", nulls_as_zeros("week_sums").alias("weekly_clicks")
    )
