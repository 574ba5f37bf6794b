"""Build the daily and weekly underperforming and trending reports.

A product is underperforming when its recent mean weekly clicks are more than one population standard
deviation below its half-year mean, and trending when its last week is more than one above. Weeks
without facts are excluded from all means; ``confidence`` is the percentage of history weeks with facts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Collection, Iterator, Sequence
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from partpulse.functions.columns import union_all
from partpulse.functions.names import has_pair, is_path_like
from partpulse.operators import series
from partpulse.operators.partitions import small_scans, spread_out
from partpulse.periods import LAST_WEEK, REPORT_DATE, REPORT_WEEK, Span
from partpulse.plans.evidence import (
    daily_evidence,
    build_day_blocks,
    split_day_range,
    build_day_series,
    evidence_from_series,
    weekly_evidence,
    to_weekly_series,
)
from partpulse.plans.layouts import (
    DAY,
    TRENDING_LAYOUT,
    UNDERPERFORMING_LAYOUT,
    WEEK,
    Grain,
    ReportLayout,
    to_combined_schema,
)
from partpulse.plans.rules import (
    RULES,
    ReportRule,
    explode_rules,
    select_report_rows,
    required_week_offsets,
)
from partpulse.sinks.scratch import eager_checkpoint
from partpulse.sources.calendar import Calendar
from partpulse.sources.warehouse import Warehouse


def daily_reports(
    facts: DataFrame,
    calendar: Calendar,
    days: Span,
    rules: Sequence[ReportRule] = RULES,
) -> DataFrame:
    """Return one scored row per ``report``, as-of ``date_ord`` and flagged pair, without narrowing metric types.

    Facts are aggregated in their existing partitions. For large inputs over many days, use ``daily_reports_spread_out``.
    """
    evidence = daily_evidence(facts.filter(has_pair()), calendar, days, rules)
    return _select_daily_report_rows(
        evidence.filter(calendar.has("date_ord", days)), rules
    )


def daily_reports_spread_out(
    facts: DataFrame,
    calendar: Calendar,
    days: Span,
    rules: Sequence[ReportRule] = RULES,
) -> DataFrame:
    """Run ``daily_reports`` at any scale, repartitioning multi-day input so each task holds only its own pairs' sums."""
    return daily_reports(
        spread_out(facts) if len(days) > 1 else facts, calendar, days, rules
    )


def weekly_reports(
    facts: DataFrame,
    calendar: Calendar,
    weeks: Span,
    rules: Sequence[ReportRule] = RULES,
    also_see: Span = LAST_WEEK,
) -> DataFrame:
    """Return one scored row per ``report``, as-of ``week_ord`` and flagged pair, without narrowing metric types.

    Each row retains the pair's weekly series, which covers the ``also_see`` offsets as well as those the rules require.
    """
    offsets = Span.covering(also_see, required_week_offsets(rules))
    weekly_series = series.build_windows(
        partial(calendar.within, facts.filter(has_pair())), weeks, offsets
    )
    return weekly_reports_from_series(
        weekly_series.filter(calendar.has("week_ord", weeks)), rules
    )


def weekly_reports_from_series(
    weekly_series: DataFrame,
    rules: Sequence[ReportRule] = RULES,
    num_stdevs: Decimal | int = 1,
) -> DataFrame:
    """Build ``weekly_reports`` from precomputed per-pair weekly series."""
    recently_clicked = weekly_series.filter(
        series.valued_weeks(Span.covering(*(rule.recent for rule in rules))) > 0
    )
    exempt_reports = {rule.report for rule in rules if rule.weekly_keeps_path_like}
    return select_report_rows(
        _drop_path_like(weekly_evidence(recently_clicked, rules), exempt_reports),
        num_stdevs,
    )


def daily_and_weekly_reports(
    facts: DataFrame, calendar: Calendar, days: Span
) -> tuple[DataFrame, DataFrame]:
    """Build ``daily_reports`` for ``days`` and ``weekly_reports`` for their weeks from a shared scan of the facts."""
    daily_chunks, weekly_chunks = [], []
    for chunk in split_day_range(calendar, days):
        day_series = _checkpoint_day_series(facts.filter(has_pair()), calendar, chunk)
        daily_chunks.append(
            evidence_from_series(day_series, calendar, chunk, chunk).filter(
                calendar.has("date_ord", chunk)
            )
        )
        weekly_chunks.append(to_weekly_series(day_series, calendar, chunk, chunk))
    weekly_series = union_all(weekly_chunks).filter(
        calendar.has("week_ord", calendar.weeks_of(days))
    )
    return _select_daily_report_rows(
        union_all(daily_chunks), RULES
    ), weekly_reports_from_series(weekly_series)


def build_combined_reports(
    facts: DataFrame,
    calendar: Calendar,
    grain: Grain,
    as_of: Span,
    rules: Sequence[ReportRule] = RULES,
) -> DataFrame:
    """Build the daily or weekly reports for the ``as_of`` ordinals, adding the combined schema's columns for storage."""
    build_reports = daily_reports_spread_out if grain is DAY else weekly_reports
    return to_combined_schema(
        build_reports(facts, calendar, as_of, rules), calendar, grain, as_of
    )


def iter_report_batches(
    facts: DataFrame,
    calendar: Calendar,
    grain: Grain,
    ordinals: Collection[int],
    batch_size: int,
) -> Iterator[tuple[Span, DataFrame]]:
    """Yield combined reports in ascending ranges of at most ``batch_size``. All ``ordinals`` must be in the calendar.

    Facts are scanned once per chunk that fits in one series. The series are checkpointed and each batch is scored
    from the checkpoint, so small batches need no additional scan or shuffle of the facts.
    """
    if not ordinals:
        return
    full_span = Span(min(ordinals), max(ordinals))
    valid_facts = facts.filter(has_pair())
    for chunk in (
        split_day_range(calendar, full_span)
        if grain is DAY
        else series.as_of_chunks(full_span, required_week_offsets(RULES))
    ):
        batches = [
            batch
            for run in Span.runs(set(chunk) & set(ordinals))
            for batch in run.chunks(batch_size)
        ]
        if len(batches) == 1:
            yield batches[0], build_combined_reports(facts, calendar, grain, batches[0])
        elif batches:
            build_reports = (
                _make_daily_report_builder
                if grain is DAY
                else _make_weekly_report_builder
            )(valid_facts, calendar, Span.covering(*batches))
            yield from (
                (
                    batch,
                    to_combined_schema(build_reports(batch), calendar, grain, batch),
                )
                for batch in batches
            )


def build_day_report_spine(calendar: Calendar, days: Span) -> DataFrame:
    """Build a spine of ``date_ord``, ``week_ord`` and ``report`` for every as-of day, so empty reports still appear."""
    per_rule = calendar.frame.filter(days.holds("date_ord")).select(
        "*", explode_rules()
    )
    return per_rule.select("date_ord", "week_ord", "report")


def report_flag_aggregates() -> list[Column]:
    """Return the ``is_underperforming`` and ``is_trending`` aggregate expressions over a pair's scored rows."""
    return [
        (count_if(rule.applies & (col("margin") > 0)) > 0).alias(f"is_{rule.report}")
        for rule in RULES
    ]


def underperforming_day(
    spark: SparkSession, source: str, as_of: dt.date = REPORT_DATE
) -> DataFrame:
    """Return products whose mean over the four seven-day buckets before ``as_of`` is unusually low."""
    return _build_day_report(Warehouse(spark, source), UNDERPERFORMING_LAYOUT, as_of)


def trending_day(
    spark: SparkSession, source: str, as_of: dt.date = REPORT_DATE
) -> DataFrame:
    """Return products whose clicks in the seven days before ``as_of`` are unusually high."""
    return _build_day_report(Warehouse(spark, source), TRENDING_LAYOUT, as_of)


def underperforming_week(
    spark: SparkSession, source: str, week: int = REPORT_WEEK
) -> DataFrame:
    """Return products whose mean over the four calendar weeks before ``week`` is unusually low."""
    return _build_week_report(Warehouse(spark, source), UNDERPERFORMING_LAYOUT, week)


def trending_week(
    spark: SparkSession, source: str, week: int = REPORT_WEEK
) -> DataFrame:
    """Return products whose clicks in the calendar week before ``week`` are unusually high."""
    return _build_week_report(Warehouse(spark, source), TRENDING_LAYOUT, week)


def _checkpoint_day_series(
    facts: DataFrame, calendar: Calendar, days: Span
) -> DataFrame:
    with small_scans(facts.sparkSession):
        return eager_checkpoint(
            build_day_series(
                build_day_blocks(spread_out(facts), calendar, days), calendar, days
            )
        )


def _make_daily_report_builder(
    facts: DataFrame, calendar: Calendar, days: Span
) -> Callable[[Span], DataFrame]:
    day_series = _checkpoint_day_series(facts, calendar, days)
    return lambda batch: _select_daily_report_rows(
        evidence_from_series(day_series, calendar, days, batch), RULES
    )


def _make_weekly_report_builder(
    facts: DataFrame, calendar: Calendar, as_of: Span
) -> Callable[[Span], DataFrame]:
    weeks = as_of.reaching(required_week_offsets(RULES))
    collected = eager_checkpoint(
        series.collect_spread_out(calendar.within(facts, weeks), weeks)
    )
    return lambda batch: weekly_reports_from_series(
        series.explode_as_of_weeks(collected, weeks, batch)
    )


def _select_daily_report_rows(
    evidence: DataFrame, rules: Sequence[ReportRule]
) -> DataFrame:
    return select_report_rows(
        _drop_path_like(
            evidence,
            kept_by={rule.report for rule in rules if rule.daily_keeps_path_like},
        )
    )


def _drop_path_like(evidence: DataFrame, kept_by: set[str]) -> DataFrame:
    # If no report keeps path-like names, the predicate is pushed down to the scan.
    return evidence.filter(col("report").isin(kept_by) | ~is_path_like())


def _build_day_report(
    warehouse: Warehouse, layout: ReportLayout, as_of: dt.date
) -> DataFrame:
    day = Span.at(warehouse.calendar.day_of(as_of))
    return layout.own_rows(
        build_combined_reports(
            warehouse.facts, warehouse.calendar, DAY, day, [layout.rule]
        ),
        DAY,
    )


def _build_week_report(
    warehouse: Warehouse, layout: ReportLayout, week: int
) -> DataFrame:
    combined = build_combined_reports(
        warehouse.facts, warehouse.calendar, WEEK, Span.at(week), [layout.rule]
    )
    return layout.own_rows(combined, WEEK)
