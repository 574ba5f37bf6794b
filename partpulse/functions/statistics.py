"""Means and population standard deviations of click counts, rounded exactly to four decimal places.

The reports use strict comparisons on rounded values, so an error in the last digit can add or drop a row.
The exact statistics are derived from integer sums and are valid for any 64-bit counts.

The *moments* of a ``history`` (a null-free array of counts) are three columns: its size ``valued_weeks``,
and its ``total`` and sum of ``squares`` as doubles. Both are exact while ``squares`` is below
``MAX_EXACT_DOUBLE_INT``. Only histories with millions of clicks in a week need another pass with slower
decimal arithmetic.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    java_method,
    lit,
    sequence,
    shiftright,
    size,
    transform,
    try_divide,
    try_multiply,
    when,
)

from partpulse.functions.arrays import array_sum, let
from partpulse.functions.columns import with_columns_computed_once, record

# A double can represent every integer below this exactly.
MAX_EXACT_DOUBLE_INT = 2**53

_IS_EXACT = f"squares < {MAX_EXACT_DOUBLE_INT}"
# The variance times the squared count (an integer), computed from exact moments.
_SCALED_VARIANCE = "valued_weeks * bigint(squares) - bigint(total) * bigint(total)"
_LARGE_SCALED_VARIANCE = "valued_weeks * aggregate(history, 0D, (sum, x) -> sum + pow(x - total / valued_weeks, 2))"
_APPROX_STDEV = f"try_divide(sqrt(if({_IS_EXACT}, {_SCALED_VARIANCE}, {_LARGE_SCALED_VARIANCE})), valued_weeks)"
_LARGE_TOTAL = "aggregate(history, cast(0 as decimal(38)), (sum, x) -> sum + x)"

# The standard deviation is an integer estimate (``guess``) plus a correction. The correction comes from the exact
# residual (``excess``): the actual scaled variance minus the one implied by the estimate. With c = x - whole_mean,
# the large-value form sums (c - guess) * (c + guess) in high and low parts, because a single product can overflow
# 38 digits even though the sum is small.
_SMALL_RESIDUAL = f"{_SCALED_VARIANCE} - valued_weeks * valued_weeks * guess * guess"
_LARGE_RESIDUAL = """valued_weeks * aggregate(
    transform(history, x -> cast(x as decimal(20)) - whole_mean - guess),
    array_repeat(cast(0 as decimal(38)), 2),
    (sums, y) -> array(
        sums[0] + y div 1000000000 * (y + guess + guess), sums[1] + y % 1000000000 * (y + guess + guess)),
    sums -> sums[0] * 1000000000 + sums[1]) - mean_rest * mean_rest"""
_ROOT = "double(guess) * valued_weeks"
_CORRECTION = f"if(excess = 0, 0, excess / (sqrt(pow({_ROOT}, 2) + excess) + {_ROOT}) / valued_weeks)"


def moment_columns(history_expr: str) -> dict[str, Column]:
    """Return the moments of the SQL array expression ``history_expr``, keyed by column name."""
    return {
        "valued_weeks": F.expr(f"size({history_expr})"),
        "total": F.expr(f"aggregate({history_expr}, 0D, (sum, x) -> sum + x)"),
        "squares": F.expr(
            f"aggregate({history_expr}, 0D, (sum, x) -> sum + pow(x, 2))"
        ),
    }


def with_approx_stats(moments_df: DataFrame) -> DataFrame:
    """Add ``rough_mean`` and ``rough_stdev`` as doubles from ``history`` and its moments; null for an empty history."""
    return with_columns_computed_once(
        moments_df,
        rough_mean=try_divide("total", "valued_weeks"),
        rough_stdev=F.expr(_APPROX_STDEV),
    )


def with_mean_and_stdev(approx_df: DataFrame) -> DataFrame:
    """Add the exact ``historic_mean`` and ``historic_stdev`` to the output of ``with_approx_stats``."""
    count = "nullif(valued_weeks, 0)"
    intermediate_exprs = {
        "large_total": f"if({_IS_EXACT}, null, {_LARGE_TOTAL})",
        "whole_mean": f"if({_IS_EXACT}, bigint(total) div {count}, large_total div {count})",
        "mean_rest": f"if({_IS_EXACT}, bigint(total) % {count}, bigint(large_total % {count}))",
        # Underestimate slightly so that the largest possible standard deviation does not overflow.
        "guess": "floor(rough_stdev * (1 - 1e-15))",
        "excess": f"if({_IS_EXACT}, double({_SMALL_RESIDUAL}), double({_LARGE_RESIDUAL}))",
    }
    stats_df = with_columns_computed_once(
        approx_df.selectExpr(
            "*", *(f"{expr} as {name}" for name, expr in intermediate_exprs.items())
        ),
        historic_mean=F.expr(f"whole_mean + {_rounded_fraction('mean_rest', count)}"),
        historic_stdev=F.expr(f"guess + floor({_CORRECTION} * 10000 + 0.5) * 0.0001"),
    )
    return stats_df.drop(*intermediate_exprs)


def with_baseline(df: DataFrame, history: Column) -> DataFrame:
    """Add ``history``, its moments, and its ``historic_mean`` and ``historic_stdev``."""
    moments_df = with_columns_computed_once(
        df.withColumn("history", history), **moment_columns("history")
    )
    return with_mean_and_stdev(with_approx_stats(moments_df))


def rounded_ratio(numerator: str, denominator: str) -> Column:
    """Divide two integer columns, rounding half away from zero to four places; null if ``denominator`` is 0."""
    fraction = _rounded_fraction(f"{numerator} % {denominator}", denominator)
    return F.expr(
        f"if({denominator} = 0, null, {numerator} div {denominator} + {fraction})"
    )


def _rounded_fraction(remainder: str, denominator: str) -> str:
    # trunc(2x) - trunc(x) is x rounded half away from zero.
    return f"({remainder} * 20000 div {denominator} - {remainder} * 10000 div {denominator}) * 0.0001"


def rounded_share(numerator: Column, denominator: Column) -> Column:
    """Divide two decimal integers with ``0 <= numerator <= denominator``, rounding half up to four places."""
    scaled_quotient = call_function(
        "div", try_multiply(numerator, lit(20_000)), denominator
    )
    exact_share = shiftright(scaled_quotient + 1, 1) * lit(Decimal("0.0001"))
    # Fall back to double precision when the scaled numerator overflows 38 digits.
    return when(
        denominator > 0,
        coalesce(
            exact_share,
            (numerator.cast("double") / denominator.cast("double")).cast(
                "decimal(5,4)"
            ),
        ),
    )


def exact_square(value: Column) -> Column:
    """Return the square of a 64-bit integer as a decimal."""
    return value.cast("decimal(19)") * value


def exact_scaled_variance(values: Column) -> Column:
    """Return the population variance of an integer array times its squared size, as a decimal integer."""
    sum_squares = array_sum(transform(values, exact_square), "decimal(38)")
    return size(values) * sum_squares - exact_square(array_sum(values))


def sigma_clip(values: Column, num_stdevs: int) -> Column:
    """Iteratively remove integers more than ``num_stdevs`` standard deviations from the mean of the remaining values.

    Return a struct of the retained values (``kept``) and the number of iterations that removed any (``rounds``).
    """

    def filter_outliers(sample: Column) -> Column:
        moments = record(
            total=array_sum(sample), limit=num_stdevs**2 * exact_scaled_variance(sample)
        )
        return let(
            moments,
            lambda m: F.filter(
                sample, lambda x: exact_square(size(sample) * x - m.total) <= m.limit
            ),
        )

    def clip_once(state: Column, iteration: Column) -> Column:
        def update_state(inliers: Column) -> Column:
            return record(
                kept=inliers,
                rounds=state.rounds + (size(inliers) < size(state.kept)).cast("int"),
            )

        # No value can be more than sqrt(n - 1) standard deviations from the mean of n values.
        may_have_outliers = (state.rounds == iteration) & (
            size(state.kept) > num_stdevs**2 + 1
        )
        return when(
            may_have_outliers, let(filter_outliers(state.kept), update_state)
        ).otherwise(state)

    return aggregate(
        sequence(lit(0), size(values)), record(kept=values, rounds=lit(0)), clip_once
    )


def poisson_at_least(count: Column, mean: Column) -> Column:
    """Return ``P(X >= count)`` for a Poisson variable ``X`` with a positive ``mean``.

    Uses the regularized lower incomplete gamma function from Apache Commons Math, which ships with Spark.
    """
    gamma_class = lit("org.apache.commons.math3.special.Gamma")
    upper_tail = java_method(
        gamma_class, lit("regularizedGammaP"), count.cast("double"), mean.cast("double")
    )
    return when(count <= 0, 1.0).otherwise(upper_tail.cast("double"))
