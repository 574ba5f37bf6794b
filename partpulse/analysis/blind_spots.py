"""Products missing from the reports because either their history window or their recent window has no facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from partpulse.functions.columns import conform_to_schema
from partpulse.functions.statistics import with_mean_and_stdev
from partpulse.operators import series
from partpulse.periods import HALF_YEAR, LAST_FOUR_WEEKS, REPORT_WEEKS, Span
from partpulse.plans.evidence import history_evidence
from partpulse.plans.rules import TRENDING, UNDERPERFORMING, is_regular, with_confidence
from partpulse.sources.schemas import PAIR_KEYS
from partpulse.sources.warehouse import Warehouse


def silent_pairs(
    spark: SparkSession, source: str, weeks: Span = REPORT_WEEKS
) -> DataFrame:
    """Return regularly clicked products that have no facts in the last four weeks."""
    windows = series.build_windows(Warehouse(spark, source).reportable_facts, weeks)
    inactive_products = windows.filter(
        is_regular() & (series.active_weeks(LAST_FOUR_WEEKS) == 0)
    )
    baselines = with_confidence(
        with_mean_and_stdev(history_evidence(inactive_products, [UNDERPERFORMING]))
    )
    return conform_to_schema(
        baselines.withColumn(
            "last_active_week", series.last_active_week(HALF_YEAR.last)
        ),
        "week_ord int, mfr_name string, part_number string, last_active_week int, confidence int, "
        "historic_mean decimal(20,4)",
    )


def new_pairs(
    spark: SparkSession, source: str, weeks: Span = REPORT_WEEKS
) -> DataFrame:
    """Return products clicked last week whose history window is empty, with their previous active week, if any."""
    warehouse = Warehouse(spark, source)
    first_week = warehouse.calendar.extent("week_ord").first

    def build_series_with_last_seen(span: Span) -> DataFrame:
        facts = warehouse.reportable_facts(Span(min(first_week, span.first), span.last))
        last_seen = F.max(when(col("week_ord") < span.first, col("week_ord")))
        return series.collect(
            facts, span, extra=[last_seen.alias("seen_before_series")]
        )

    clicks = series.sum_at(TRENDING.recent.last)
    new_products = series.slide_windows(build_series_with_last_seen, weeks).filter(
        (clicks > 0) & (series.active_weeks(TRENDING.history) == 0)
    )
    previous_active_week = coalesce(
        series.last_active_week(TRENDING.history.last), "seen_before_series"
    )
    return new_products.select(
        "week_ord",
        *PAIR_KEYS,
        clicks.alias("clicks_this_week"),
        previous_active_week.alias("previous_active_week"),
    )
