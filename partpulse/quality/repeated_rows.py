"""Measure how duplicate fact rows affect the weekly reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, lit, when

from partpulse.functions.columns import explode_records, record
from partpulse.functions.names import has_pair
from partpulse.operators import series
from partpulse.operators.partitions import checkpoint_with_small_scans, spread_out
from partpulse.periods import REPORT_WEEKS, Span
from partpulse.plans.reports import weekly_reports_from_series
from partpulse.sources.schemas import DAY_PAIR_KEYS, PAIR_KEYS
from partpulse.sources.warehouse import Warehouse


def repeated_rows_report_impact(
    spark: SparkSession, source: str, weeks: Span = REPORT_WEEKS
) -> DataFrame:
    """Return the weekly report rows that duplicate facts cause or suppress, to assess the need for a restatement.

    Facts are duplicates if they have the same day, pair and clicks. The reports sum all of them; this check also
    evaluates each product after deduplication. ``effect`` is ``caused`` for a row reported only with duplicates,
    and ``hidden`` for one reported only without them.
    """
    warehouse = Warehouse(spark, source)

    def sum_with_and_without_duplicates(span: Span) -> DataFrame:
        distinct_facts = (
            spread_out(warehouse.facts.filter(has_pair()))
            .groupBy(*DAY_PAIR_KEYS, "clicks")
            .count()
        )
        per_week = warehouse.calendar.within(distinct_facts, span).groupBy(
            *PAIR_KEYS, "week_ord"
        )
        sums = per_week.agg(
            F.sum(col("clicks") * col("count")).alias("repeated"),
            F.sum("clicks").alias("once"),
        )
        with_duplicates = record(with_repeats=lit(True), clicks=col("repeated"))
        deduplicated = record(with_repeats=lit(False), clicks=col("once"))
        return sums.select(
            *PAIR_KEYS, "week_ord", explode_records(with_duplicates, deduplicated)
        )

    effect = when(bool_and("with_repeats"), "caused").when(
        ~bool_or("with_repeats"), "hidden"
    )
    return checkpoint_with_small_scans(
        weekly_reports_from_series(
            series.build_windows(
                sum_with_and_without_duplicates,
                weeks,
                keys=["with_repeats", *PAIR_KEYS],
            )
        )
        .groupBy("report", "week_ord", *PAIR_KEYS)
        .agg(effect.alias("effect"), F.max("confidence").alias("confidence"))
        .filter(col("effect").isNotNull())
    )
