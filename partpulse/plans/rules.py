"""The two report rules and the shared logic that scores products against them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, signum

from partpulse.functions.statistics import rounded_ratio, with_mean_and_stdev
from partpulse.operators import series
from partpulse.periods import (
    HALF_YEAR,
    LAST_FOUR_WEEKS,
    LAST_WEEK,
    NEXT_FOUR_WEEKS,
    Span,
)

MIN_CONFIDENCE = 50
# A product is regular when it has facts in at least half of the last 26 weeks.
MIN_REGULAR_WEEKS = 13


@dataclass(frozen=True)
class ReportRule:
    """A report's comparison windows, as offsets from the as-of week, and the direction of the shift it detects.

    A daily report replaces the ``recent`` weeks with the same number of seven-day buckets before the as-of day.
    Path-like manufacturer names are excluded unless the corresponding ``*_keeps_path_like`` flag is set.
    """

    report: str
    history: Span
    recent: Span
    direction: int
    daily_keeps_path_like: bool = False
    weekly_keeps_path_like: bool = False

    def __post_init__(self) -> None:
        if (
            self.recent.first not in LAST_FOUR_WEEKS
            or self.recent.last != LAST_WEEK.last
            or self.history.last >= 0
        ):
            raise ValueError(
                "a rule compares the last one to four weeks with a history before the as-of week"
            )

    @property
    def applies(self) -> Column:
        """A predicate matching the rows of this rule's report."""
        return expr(f"report = '{self.report}'")


UNDERPERFORMING = ReportRule(
    "underperforming",
    history=HALF_YEAR,
    recent=LAST_FOUR_WEEKS,
    direction=-1,
    weekly_keeps_path_like=True,
)
TRENDING = ReportRule(
    "trending", history=Span(HALF_YEAR.first, -2), recent=LAST_WEEK, direction=1
)
RULES = (UNDERPERFORMING, TRENDING)

# Columns holding each row's window bounds, added by ``explode_rules``.
HISTORY_OFFSET_COLUMNS = series.OffsetColumns("history_first", "history_last")
RECENT_OFFSET_COLUMNS = series.OffsetColumns("recent_first", "recent_last")


def required_week_offsets(rules: Sequence[ReportRule]) -> Span:
    """Return the offsets that a weekly series must cover to evaluate ``rules``."""
    return Span.covering(LAST_FOUR_WEEKS, *(rule.history for rule in rules))


def explode_rules(rules: Sequence[ReportRule] = RULES) -> Column:
    """Return a generator column that emits one row per rule, with its ``report``, ``direction`` and window bounds."""
    structs = (
        f"struct('{rule.report}' as report, {rule.direction} as direction, "
        f"{rule.history.first} as history_first, {rule.history.last} as history_last, "
        f"{rule.recent.first} as recent_first, {rule.recent.last} as recent_last)"
        for rule in rules
    )
    return expr(f"inline(array({', '.join(structs)}))")


def is_regular() -> Column:
    """Return whether a weekly series row has facts in at least half of the last 26 weeks."""
    return series.active_weeks(HALF_YEAR) >= MIN_REGULAR_WEEKS


def with_confidence(evidence: DataFrame) -> DataFrame:
    """Add ``confidence``, the integer percentage of history weeks that have facts, and ``confidence_met``."""
    return evidence.selectExpr(
        "*",
        "int(active_weeks * 100 div (history_last - history_first + 1)) as confidence",
        f"confidence >= {MIN_CONFIDENCE} as confidence_met",
    )


def score_evidence(evidence: DataFrame, num_stdevs: Decimal | int = 1) -> DataFrame:
    """Add the report metrics to evidence rows (see ``partpulse.plans.evidence``).

    ``margin`` is how far the rounded ``recent_value`` is past the threshold, set ``num_stdevs * historic_stdev`` from
    ``historic_mean``. A row is reported when its margin is positive. The margin is null if either window has no clicks.
    """
    with_recent = evidence.withColumn(
        "recent_value", rounded_ratio("recent_clicks", "recent_periods")
    )
    return with_confidence(with_mean_and_stdev(with_recent)).withColumn(
        "margin", margin(num_stdevs)
    )


def select_report_rows(evidence: DataFrame, num_stdevs: Decimal | int = 1) -> DataFrame:
    """Return scored rows with a positive margin. A prefilter limits costly decimal arithmetic to likely matches."""
    return score_evidence(
        evidence.filter(_candidate_predicate(num_stdevs)), num_stdevs
    ).filter("margin > 0")


def margin(num_stdevs: Decimal | int) -> Column:
    """Return a scored row's margin at a threshold of ``num_stdevs`` standard deviations."""
    threshold = (
        "historic_stdev" if num_stdevs == 1 else f"{num_stdevs} * historic_stdev"
    )
    return expr(
        f"if(direction > 0, recent_value - historic_mean, historic_mean - recent_value) - {threshold}"
    )


def is_above_threshold(clicks: Column) -> Column:
    """Return whether ``clicks`` exceeds the row's trending threshold; false if either is null."""
    return coalesce(clicks > col("historic_mean") + col("historic_stdev"), lit(False))


def shift_persisted() -> Column:
    """Return whether a weekly report row's mean over the next four weeks stays on the reported side of its baseline."""
    baseline_delta = series.total(NEXT_FOUR_WEEKS) - len(NEXT_FOUR_WEEKS) * col(
        "historic_mean"
    )
    return signum(baseline_delta) == col("direction")


def _candidate_predicate(num_stdevs: Decimal | int) -> str:
    """Build a floating-point prefilter that keeps every row with a positive margin and drops most others.

    The tolerance is much larger than both four-decimal rounding error and double-precision error.
    """
    shift = "direction * (try_divide(recent_clicks, recent_periods) - rough_mean)"
    tolerance = f"{1 + num_stdevs} * (1e-3 + 1e-12 * (abs(rough_mean) + rough_stdev))"
    return f"{shift} > {num_stdevs} * rough_stdev - {tolerance}"
