"""Measure how days missing from the fact table affect the daily reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    bool_and,
    bool_or,
    broadcast,
    col,
    expr,
    lit,
    when,
)

from partpulse.functions.arrays import nulls_as_zeros
from partpulse.functions.columns import conform_to_schema, union_all
from partpulse.functions.names import is_reportable
from partpulse.operators import series
from partpulse.operators.joins import narrow_to
from partpulse.operators.partitions import checkpoint_with_small_scans, spread_out
from partpulse.periods import DAYS_PER_WEEK, REPORT_DAYS, Span
from partpulse.plans.evidence import (
    build_day_blocks,
    split_day_range,
    evidence_from_blocks,
)
from partpulse.plans.rules import select_report_rows
from partpulse.sinks.scratch import eager_checkpoint
from partpulse.sources.calendar import Calendar
from partpulse.sources.schemas import DAY_PAIR_KEYS, PAIR_KEYS
from partpulse.sources.warehouse import Warehouse

# A missing day is imputed from the same weekday in these preceding weeks.
_LOOKBACK_WEEKS = Span(1, 5)
_IMPACT_SCHEMA = (
    "report string, date_ord int, mfr_name string, part_number string, effect string, "
    "historic_mean decimal(20,4), historic_stdev decimal(20,4), confidence int, recent_value decimal(20,4)"
)


def lost_day_report_impact(
    spark: SparkSession, source: str, days: Span = REPORT_DAYS
) -> DataFrame:
    """Return the daily report rows that missing days of facts cause or suppress.

    Each product is evaluated with and without the rows from ``impute_missing_days``. ``effect`` is ``caused`` for a
    row reported only without imputation, and ``hidden`` for one reported only with it. Metrics come from the variant
    that reports the row. Products with no imputed rows cannot differ, so they are filtered out on read.
    """
    warehouse = Warehouse(spark, source)
    calendar = warehouse.calendar
    imputed = eager_checkpoint(
        impute_missing_days(warehouse.facts, calendar).filter(is_reportable())
    )
    observed = narrow_to(
        warehouse.facts.filter(is_reportable()), imputed.select(*PAIR_KEYS)
    )
    variants = observed.selectExpr(
        *imputed.columns, "explode(array(false, true)) as is_filled"
    )
    facts = spread_out(variants.unionByName(imputed.withColumn("is_filled", lit(True))))
    evidence = union_all(
        evidence_from_blocks(
            build_day_blocks(facts, calendar, chunk, ["is_filled"]),
            calendar,
            chunk,
            extra_keys=["is_filled"],
        )
        for chunk in split_day_range(calendar, days)
    )
    effect = (
        when(bool_and("is_filled"), "hidden")
        .when(~bool_or("is_filled"), "caused")
        .alias("effect")
    )
    metrics = (
        F.max(name).alias(name)
        for name in ("historic_mean", "historic_stdev", "confidence", "recent_value")
    )
    rows = select_report_rows(evidence.filter(calendar.has("date_ord", days)))
    affected = (
        rows.groupBy("report", "date_ord", *PAIR_KEYS)
        .agg(effect, *metrics)
        .filter("effect is not null")
    )
    return checkpoint_with_small_scans(conform_to_schema(affected, _IMPACT_SCHEMA))


def find_missing_days(facts: DataFrame, calendar: Calendar) -> list[int]:
    """Return the ``date_ord`` of each calendar day that has no facts, between the first and last loaded days."""
    loaded = {
        day
        for (day,) in calendar.attach(facts.select("date_key").distinct())
        .select("date_ord")
        .collect()
    }
    return (
        sorted(
            set(calendar.ordinals("date_ord", Span(min(loaded), max(loaded)))) - loaded
        )
        if loaded
        else []
    )


def impute_missing_days(facts: DataFrame, calendar: Calendar) -> DataFrame:
    """Impute each pair's clicks on missing days as the median for that weekday over the previous five weeks.

    Days without clicks count as 0. Only rows with a positive median are returned.
    """
    missing_days = find_missing_days(facts, calendar)
    lookback_spans = Span.runs(
        day - DAYS_PER_WEEK * weeks for day in missing_days for weeks in _LOOKBACK_WEEKS
    )
    lookback_dates = [
        date for span in lookback_spans for date in calendar.dates("date_ord", span)
    ]
    exploded = calendar.attach(
        facts.filter(col("date_key").isin(lookback_dates))
    ).selectExpr(
        *PAIR_KEYS,
        "clicks",
        "date_ord",
        f"explode(sequence({_LOOKBACK_WEEKS.first}, {_LOOKBACK_WEEKS.last})) as weeks",
    )
    missing_dates = calendar.frame.filter(col("date_ord").isin(missing_days)).select(
        "date_ord", "date_key"
    )
    shifted = exploded.withColumn(
        "date_ord", expr(f"date_ord + {DAYS_PER_WEEK} * weeks")
    )
    median = array_sort(
        nulls_as_zeros(series.sums_by_period("weeks", _LOOKBACK_WEEKS))
    )[len(_LOOKBACK_WEEKS) // 2]
    medians = (
        shifted.join(broadcast(missing_dates), "date_ord")
        .groupBy(*DAY_PAIR_KEYS)
        .agg(median.alias("clicks"))
    )
    return medians.filter("clicks > 0")
