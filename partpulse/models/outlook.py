"""Models that predict a product's clicks, trend persistence and risk of underperforming.

To avoid data leakage, features use only weeks before a row's as-of week, and the training period ends
early enough that all labels are known by the first prediction week.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    greatest,
    least,
    lit,
    log1p,
    sequence,
    size,
    sqrt,
    transform,
    try_divide,
    zeroifnull,
)

from partpulse.functions.columns import with_columns_computed_once
from partpulse.models.linear import fit_linear, fit_logistic
from partpulse.operators import series
from partpulse.periods import (
    EARLY_WARNING_WEEK,
    HALF_YEAR,
    LAST_FOUR_WEEKS,
    NEXT_FOUR_WEEKS,
    PERSISTENCE_WEEKS,
    REPORT_WEEK,
    Span,
)
from partpulse.plans.evidence import history_evidence
from partpulse.plans.reports import weekly_reports, weekly_reports_from_series
from partpulse.plans.rules import TRENDING, UNDERPERFORMING, is_regular, shift_persisted
from partpulse.sinks.scratch import eager_checkpoint
from partpulse.sources.schemas import PAIR_KEYS
from partpulse.sources.warehouse import Warehouse

# Smoothing factors (alpha) for the fast, medium and slow exponential moving averages.
SMOOTHING = {"fast_level": 0.5, "medium_level": 0.25, "slow_level": 0.08}
# Lookback windows for the mean-click features, with finer granularity for recent weeks.
LEVEL_WINDOWS = (
    Span.at(-1),
    Span.at(-2),
    Span.at(-3),
    Span.at(-4),
    Span(-8, -5),
    Span(-13, -9),
    Span(-26, -14),
)
SHIFT_WINDOWS = (Span(-1, -1), Span(-2, -1), Span(-3, -1), Span(-8, -1))
MAX_SHIFT = 6.0


def next_week_forecast(
    spark: SparkSession, source: str, week: int = REPORT_WEEK, training_weeks: int = 13
) -> DataFrame:
    """Forecast each regular product's clicks for ``week``, alongside its half-year mean and actual clicks.

    The model combines exponential moving averages of the square roots of weekly clicks. The square root stabilizes
    the variance of count data and makes the fit approximate the median, which keeps absolute errors low.
    """
    windows = series.build_windows(
        Warehouse(spark, source).reportable_facts,
        Span(week - training_weeks, week),
        Span(HALF_YEAR.first, 0),
    )
    sqrt_df = with_columns_computed_once(
        windows.filter(is_regular()),
        roots=transform(series.sums_or_zeros(HALF_YEAR), _safe_sqrt),
    )
    examples = eager_checkpoint(
        sqrt_df.select(
            *PAIR_KEYS,
            "week_ord",
            (series.total(HALF_YEAR) / len(HALF_YEAR)).alias("baseline_clicks"),
            zeroifnull(series.sum_at(0)).alias("actual_clicks"),
            *(
                _exponential_moving_average("roots", alpha).alias(name)
                for name, alpha in SMOOTHING.items()
            ),
        )
    )
    target = _safe_sqrt(col("actual_clicks"))
    # Downweight outliers so a spike in the target or a feature has no more influence than a normal week.
    spread = greatest(target, *SMOOTHING) - least(target, *SMOOTHING)
    weight = 1 / (1 + F.pow(spread / 4, 2))
    model = fit_linear(
        examples.filter(col("week_ord") < week), list(SMOOTHING), target, weight
    )
    forecast = F.pow(greatest(model.value(), lit(0.0)), 2).alias("forecast_clicks")
    return examples.filter(col("week_ord") == week).select(
        *PAIR_KEYS, "baseline_clicks", "actual_clicks", forecast
    )


def trend_persistence_model(
    spark: SparkSession,
    source: str,
    weeks: Span = PERSISTENCE_WEEKS,
    training_weeks: int = 24,
) -> DataFrame:
    """Predict the probability that each trending product stays above its historical mean for the next four weeks."""
    warehouse = Warehouse(spark, source)
    train_span = _training_weeks(weeks.first, training_weeks)
    trending = weekly_reports(
        warehouse.facts,
        warehouse.calendar,
        Span.covering(train_span, weeks),
        [TRENDING],
        also_see=NEXT_FOUR_WEEKS,
    )
    scored = _with_probability(
        trending.withColumn("persisted", shift_persisted()),
        "persisted",
        train_span,
        weeks,
    )
    return scored.select("week_ord", *PAIR_KEYS, "persisted", "probability")


def underperformance_early_warning(
    spark: SparkSession,
    source: str,
    week: int = EARLY_WARNING_WEEK,
    training_weeks: int = 24,
) -> DataFrame:
    """Predict the probability of underperforming within four weeks for each regular product not currently flagged."""
    train_span = _training_weeks(week, training_weeks)
    horizon = len(NEXT_FOUR_WEEKS)
    windows = series.build_windows(
        Warehouse(spark, source).reportable_facts,
        Span(train_span.first, week + horizon),
    )
    reports = weekly_reports_from_series(windows, [UNDERPERFORMING])
    flagged_weeks = reports.groupBy(*PAIR_KEYS).agg(
        collect_list("week_ord").alias("listed_weeks")
    )

    def is_flagged(start_offset: int, end_offset: int) -> Column:
        week_range = sequence(
            col("week_ord") + start_offset, col("week_ord") + end_offset
        )
        return coalesce(arrays_overlap("listed_weeks", week_range), lit(False))

    unflagged = (
        windows.filter(is_regular())
        .join(flagged_weeks, list(PAIR_KEYS), "left")
        .filter(~is_flagged(0, 0))
    )
    labelled = history_evidence(unflagged, [UNDERPERFORMING]).withColumn(
        "listed_later", is_flagged(1, horizon)
    )
    scored = _with_probability(labelled, "listed_later", train_span, Span.at(week))
    return scored.select(*PAIR_KEYS, "listed_later", "probability")


def _training_weeks(first_prediction_week: int, num_weeks: int) -> Span:
    """Return the latest as-of weeks whose four-week label window ends before ``first_prediction_week``."""
    return Span(1 - num_weeks, 0).shift(first_prediction_week - len(NEXT_FOUR_WEEKS))


def _with_probability(
    df: DataFrame, label: str, train_span: Span, prediction_span: Span
) -> DataFrame:
    features = _demand_features(df)
    filtered_df = df.filter(
        train_span.holds("week_ord") | prediction_span.holds("week_ord")
    )
    examples = eager_checkpoint(
        filtered_df.withColumns(features).select(
            "week_ord", *PAIR_KEYS, label, *features
        )
    )
    model = fit_logistic(
        examples.filter(train_span.holds("week_ord")), list(features), label
    )
    return examples.filter(prediction_span.holds("week_ord")).withColumn(
        "probability", model.probability()
    )


def _demand_features(df: DataFrame) -> dict[str, Column]:
    """Build log-scaled or bounded feature columns from the output of ``history_evidence``."""
    mean = zeroifnull("rough_mean")
    stdev = zeroifnull("rough_stdev")
    features = {
        "log_mean": _safe_log1p(mean),
        "log_stdev": _safe_log1p(stdev),
        "room_to_fall": _clamp(mean - stdev - 1, 1.0),
        "weeks_active": series.active_weeks(HALF_YEAR),
        "weeks_active_lately": series.active_weeks(LAST_FOUR_WEEKS),
        "weeks_above_mean": size(F.filter("history", lambda clicks: clicks > mean)),
    }
    for window in LEVEL_WINDOWS:
        features[f"level_{-window.first}"] = _safe_log1p(
            series.moments(df, window)["total"] / len(window)
        )
    for window in SHIFT_WINDOWS:
        moments = series.moments(df, window)
        recent_mean = zeroifnull(try_divide(moments["total"], moments["valued_weeks"]))
        features[f"shift_{len(window)}"] = _clamp(
            (recent_mean - mean) / (stdev + 0.5), MAX_SHIFT
        )
    return features


def _exponential_moving_average(array_col: str, alpha: float) -> Column:
    weighted_sum = aggregate(
        array_col, lit(0.0), lambda acc, value: acc + alpha * (value - acc)
    )
    return weighted_sum / (1 - F.pow(1 - alpha, size(array_col)))


def _safe_sqrt(value: Column) -> Column:
    return sqrt(greatest(value, lit(0)))


def _safe_log1p(value: Column) -> Column:
    return log1p(greatest(value, lit(0)))


def _clamp(value: Column, limit: float) -> Column:
    return least(greatest(value, lit(-limit)), lit(limit))
