"""Compute the aggregates used to score products ("evidence") for any number of as-of weeks or days in one pass.

There is one evidence row per key, as-of ordinal and ``report``. It contains:

- the direction and windows of the report's rule (see ``partpulse.plans.rules.explode_rules``)
- ``active_weeks``: the number of history weeks that have facts
- ``history``: their non-null click sums, with the moments from ``partpulse.functions.statistics``
- ``rough_mean`` and ``rough_stdev``: their approximate mean and standard deviation, as doubles
- ``bucket_0`` to ``bucket_3``: the click sums of the last four periods, oldest first
- ``active_buckets``: the number of those periods that have facts
- ``recent_clicks`` and ``recent_periods``: the sum and count of the non-null buckets in the rule's recent window
- ``recent_drop``: the click sum of the earliest bucket with facts, minus that of the latest

Each row also remains a valid weekly series row (see ``partpulse.operators.series``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from partpulse.functions.columns import with_columns_computed_once, union_all
from partpulse.functions.statistics import with_approx_stats
from partpulse.operators import series, trailing
from partpulse.operators.partitions import spread_out
from partpulse.periods import DAYS_PER_WEEK, HALF_YEAR, LAST_FOUR_WEEKS, Span
from partpulse.plans.rules import (
    HISTORY_OFFSET_COLUMNS,
    RULES,
    ReportRule,
    explode_rules,
    required_week_offsets,
)
from partpulse.sources.calendar import Calendar
from partpulse.sources.schemas import PAIR_KEYS, PART_FIRST_KEYS

# The four recent periods, oldest first: calendar weeks, or seven-day buckets that end before the as-of day.
BUCKETS = Span(0, len(LAST_FOUR_WEEKS) - 1)
RECENT_DAYS = DAYS_PER_WEEK * len(BUCKETS)
# A daily report also reads days from the as-of week.
_DAILY_OFFSETS = Span(HALF_YEAR.first, 0)


def history_evidence(
    weekly_series: DataFrame, rules: Sequence[ReportRule] = RULES
) -> DataFrame:
    """Explode a weekly series by rule and add the aggregates for each rule's history window."""
    per_rule = weekly_series.select("*", explode_rules(rules))
    stats = {
        "active_weeks": series.active_weeks(HISTORY_OFFSET_COLUMNS),
        **series.moments(weekly_series, HISTORY_OFFSET_COLUMNS),
    }
    return with_approx_stats(with_columns_computed_once(per_rule, **stats))


def weekly_evidence(
    weekly_series: DataFrame, rules: Sequence[ReportRule] = RULES
) -> DataFrame:
    """Build evidence for the as-of weeks of a weekly series."""
    buckets = [
        (series.sum_at(offset), series.has_facts_at_offset(offset))
        for offset in LAST_FOUR_WEEKS
    ]
    return _with_recent_evidence(history_evidence(weekly_series, rules), buckets)


def single_day_evidence(
    facts: DataFrame, calendar: Calendar, day: int, rules: Sequence[ReportRule] = RULES
) -> DataFrame:
    """Build evidence for one as-of day and every pair in ``facts``, which must include calendar ordinals."""
    week = calendar.week_of(day)
    weeks = required_week_offsets(rules).shift(week)
    bucketed = facts.selectExpr(
        "*", f"int(floor((date_ord - {day - RECENT_DAYS}) / {DAYS_PER_WEEK})) as bucket"
    )
    sums = series.sums_by_period("bucket", BUCKETS)
    flags = series.period_bitmask("bucket", BUCKETS)
    collected = series.collect(
        bucketed, weeks, extra=[sums.alias("buckets"), flags.alias("bucket_flags")]
    )
    weekly_series = series.as_of_week(collected, weeks, week).withColumn(
        "date_ord", lit(day)
    )
    buckets = [
        (expr(f"buckets[{n}]"), expr(f"getbit(bucket_flags, {n}) = 1")) for n in BUCKETS
    ]
    return _with_recent_evidence(history_evidence(weekly_series, rules), buckets)


def daily_evidence(
    facts: DataFrame,
    calendar: Calendar,
    days: Span,
    rules: Sequence[ReportRule] = RULES,
) -> DataFrame:
    """Build evidence for the as-of ``days``, covering at least every pair with recent facts."""
    if required_week_offsets(rules).first not in HALF_YEAR:
        raise ValueError("daily reports look back half a year at most")
    if len(days) == 1:
        weeks = _DAILY_OFFSETS.shift(calendar.week_of(days.first))
        return single_day_evidence(
            calendar.within(facts, weeks), calendar, days.first, rules
        )
    return union_all(
        evidence_from_blocks(
            build_day_blocks(facts, calendar, chunk), calendar, chunk, rules
        )
        for chunk in split_day_range(calendar, days)
    )


def split_day_range(calendar: Calendar, days: Span) -> list[Span]:
    """Split ``days`` into chunks that each fit in one series, including their history window."""
    week_chunks = series.as_of_chunks(calendar.weeks_of(days), _DAILY_OFFSETS)
    return [
        Span(max(chunk.first, days.first), min(chunk.last, days.last))
        for chunk in map(calendar.days_of, week_chunks)
    ]


def build_day_blocks(
    facts: DataFrame,
    calendar: Calendar,
    days: Span,
    extra_keys: Sequence[Column | str] = (),
) -> DataFrame:
    """Build per-pair trailing sums (see ``partpulse.operators.trailing``) for one ``split_day_range`` chunk.

    The result is partitioned by pair, so downstream per-pair operations need no further shuffle. Repartition large
    ``facts`` with ``spread_out`` first, which avoids shuffling the blocks and keeps them out of the scan tasks.
    """
    weeks = calendar.weeks_of(days).reaching(_DAILY_OFFSETS)
    blocks = trailing.build_blocks(
        calendar.within(facts, weeks),
        calendar.days_of(weeks).first,
        [*PAIR_KEYS, *extra_keys],
    )
    return spread_out(blocks)


def evidence_from_blocks(
    blocks: DataFrame,
    calendar: Calendar,
    days: Span,
    rules: Sequence[ReportRule] = RULES,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Build evidence for the as-of ``days`` from ``build_day_blocks`` output. ``week_start`` is the week's first day."""
    return evidence_from_series(
        build_day_series(blocks, calendar, days, extra_keys),
        calendar,
        days,
        days,
        rules,
    )


def build_day_series(
    blocks: DataFrame, calendar: Calendar, days: Span, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Concatenate each pair's blocks from ``build_day_blocks`` into one row."""
    return trailing.collect(
        blocks, _required_days(calendar, days), [*PART_FIRST_KEYS, *extra_keys]
    )


def to_weekly_series(
    day_series: DataFrame, calendar: Calendar, series_span: Span, days: Span
) -> DataFrame:
    """Convert a day series built for ``series_span`` to a weekly series for the weeks of the subrange ``days``."""
    weeks = calendar.weeks_of(series_span).reaching(_DAILY_OFFSETS)
    return series.explode_as_of_weeks(day_series, weeks, calendar.weeks_of(days))


def evidence_from_series(
    day_series: DataFrame,
    calendar: Calendar,
    series_span: Span,
    days: Span,
    rules: Sequence[ReportRule] = RULES,
) -> DataFrame:
    """Build evidence for ``days``, a subrange of the ``series_span`` that ``day_series`` was built for."""
    input_days = _required_days(calendar, series_span)
    per_week = (
        to_weekly_series(day_series, calendar, series_span, days)
        .filter(series.active_weeks(Span(LAST_FOUR_WEEKS.first, 0)) > 0)
        .selectExpr(
            "*", f"{input_days.first} + {DAYS_PER_WEEK} * week_place as week_start"
        )
    )
    # The buckets for a week's seven as-of days end on 28 consecutive days, starting with bucket 0 of its first day.
    first_bucket_end = f"week_start - {RECENT_DAYS} + {DAYS_PER_WEEK - 1}"
    recent = trailing.slice_days(
        per_week, start=f"{first_bucket_end} - {input_days.first}", length=RECENT_DAYS
    )
    # History only changes once a week, so compute its moments before exploding each row into seven days.
    per_day = (
        history_evidence(recent, rules)
        .selectExpr("*", f"explode(sequence(0, {DAYS_PER_WEEK - 1})) as weekday")
        .selectExpr("*", "week_start + weekday as date_ord")
        .filter(days.holds("date_ord"))
    )
    bucket_ends = [f"weekday + {DAYS_PER_WEEK * bucket}" for bucket in BUCKETS]
    return _with_recent_evidence(
        per_day,
        [
            (trailing.trailing_sum_at(end), trailing.has_facts_at(end))
            for end in bucket_ends
        ],
    )


def _required_days(calendar: Calendar, days: Span) -> Span:
    return calendar.days_of(calendar.weeks_of(days).reaching(_DAILY_OFFSETS))


def _with_recent_evidence(
    df: DataFrame, buckets: Sequence[tuple[Column, Column]]
) -> DataFrame:
    """Add the recent-window aggregates, given a ``(clicks, has_facts)`` tuple for each bucket."""
    columns = {}
    for n, (clicks, has_facts) in enumerate(buckets):
        columns |= {f"bucket_{n}": clicks, f"has_facts_{n}": has_facts}
    is_included = [
        f"recent_first <= {offset} and bucket_{n} is not null"
        for n, offset in enumerate(LAST_FOUR_WEEKS)
    ]
    when_clauses = [f"when has_facts_{n} then bucket_{n}" for n in BUCKETS]
    return df.withColumns(columns).withColumns(
        {
            "active_buckets": expr(" + ".join(f"int(has_facts_{n})" for n in BUCKETS)),
            "recent_clicks": expr(
                " + ".join(f"if({is_included[n]}, bucket_{n}, 0)" for n in BUCKETS)
            ),
            "recent_periods": expr(
                " + ".join(f"if({is_included[n]}, 1, 0)" for n in BUCKETS)
            ),
            "recent_drop": expr(
                f"case {' '.join(when_clauses)} end - case {' '.join(reversed(when_clauses))} end"
            ),
        }
    )
