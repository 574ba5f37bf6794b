"""Validate the date dimension once, then use it to prune fact scans and label report rows."""

from __future__ import annotations

import datetime as dt
import logging
from collections import Counter
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit

from partpulse.periods import DAYS_PER_WEEK, Span

log = logging.getLogger(__name__)

# About five centuries. This limit makes it safe to collect and broadcast the calendar.
MAX_CALENDAR_DAYS = 200_000


class CalendarError(ValueError):
    """Raised when the date dimension is invalid and would produce incorrect report counts."""


class _CalendarDay(NamedTuple):
    calendar_date: dt.date
    date_key: dt.date
    date_ord: int
    week_ord: int
    year: int
    week_desc: str


class Calendar:
    """A date dimension validated for size and date uniqueness.

    The ``ordinal`` argument of each method is a column name: either ``date_ord`` or ``week_ord``.
    """

    def __init__(self, date_dim: DataFrame) -> None:
        self.frame = date_dim
        rows = date_dim.selectExpr(*_CalendarDay._fields).take(MAX_CALENDAR_DAYS + 1)
        if len(rows) > MAX_CALENDAR_DAYS:
            raise CalendarError(f"date_dim has more than {MAX_CALENDAR_DAYS} rows")
        self._days = sorted(map(_CalendarDay._make, rows))
        for column in ("calendar_date", "date_key"):
            for value, count in Counter(
                getattr(day, column) for day in self._days
            ).most_common(1):
                if count > 1:
                    raise CalendarError(
                        f"{column} {value} is in date_dim {count} times"
                    )

    def extent(self, ordinal: str) -> Span:
        """Return the span from the minimum to the maximum value of ``ordinal``."""
        values = [getattr(day, ordinal) for day in self._days] or [0]
        return Span(min(values), max(values))

    def ordinals(self, ordinal: str, span: Span) -> list[int]:
        """Return the calendar's distinct ``ordinal`` values within ``span``, sorted."""
        return sorted({getattr(day, ordinal) for day in self._days_in(ordinal, span)})

    def dates(self, ordinal: str, span: Span) -> list[dt.date]:
        """Return the sorted ``date_key`` values of the days whose ``ordinal`` is in ``span``."""
        return sorted(day.date_key for day in self._days_in(ordinal, span))

    def has(self, ordinal: str, span: Span) -> Column:
        """Return a predicate matching rows whose ``ordinal`` is in both ``span`` and the calendar."""
        missing = set(span).difference(self.ordinals(ordinal, span))
        return (
            span.holds(ordinal) & ~col(ordinal).isin(missing)
            if missing
            else span.holds(ordinal)
        )

    def day_of(self, date: dt.date) -> int:
        """Return the ``date_ord`` of ``date``.

        An unknown date maps to an ordinal before the start of the calendar, so its reports are empty.
        """
        for day in self._days:
            if day.calendar_date == date:
                return day.date_ord
        log.warning("%s is not in date_dim, so nothing is reported for it", date)
        return self.extent("date_ord").first - 1

    def week_of(self, date_ord: int) -> int:
        """Return the ``week_ord`` of a day. An unknown day maps to the week before the start of the calendar."""
        matches = (day.week_ord for day in self._days if day.date_ord == date_ord)
        return next(matches, self.extent("week_ord").first - 1)

    def weeks_of(self, days: Span) -> Span:
        """Return the span of seven-day weeks that overlap ``days``."""
        return Span(
            *(
                (day - self._week_origin) // DAYS_PER_WEEK
                for day in (days.first, days.last)
            )
        )

    def days_of(self, weeks: Span) -> Span:
        """Return the span of days covered by the seven-day ``weeks``."""
        return Span(
            DAYS_PER_WEEK * weeks.first, DAYS_PER_WEEK * (weeks.last + 1) - 1
        ).shift(self._week_origin)

    def attach(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Add ``date_ord`` and ``week_ord`` with a broadcast join on ``date_key``."""
        return facts.join(
            broadcast(self.frame.select("date_key", "date_ord", "week_ord")),
            "date_key",
            how,
        )

    def within(
        self, facts: DataFrame, span: Span, ordinal: str = "week_ord"
    ) -> DataFrame:
        """Filter to rows whose ``ordinal`` is in ``span`` and add both ordinal columns.

        The filter uses date literals to enable partition pruning and row group skipping. If the dates and
        ordinals are contiguous over that range, the ordinals are computed from the date without a join.
        """
        days = self._days_in(ordinal, span)
        if not days:
            return self.attach(facts.filter("false"))
        dates = [day.date_key for day in days]
        filtered = facts.filter(
            f"date_key between date'{min(dates)}' and date'{max(dates)}'"
        )
        start = days[0]
        weekday = DAYS_PER_WEEK - sum(day.week_ord == start.week_ord for day in days)
        if not all(
            _has_consistent_ordinals(start, weekday, offset, day)
            for offset, day in enumerate(days)
        ):
            return self.attach(filtered).filter(span.holds(ordinal))
        offset_sql = f"datediff(date_key, date'{start.date_key}')"
        return filtered.selectExpr(
            "*",
            f"{start.date_ord} + {offset_sql} as date_ord",
            f"{start.week_ord} + int(({weekday} + {offset_sql}) div {DAYS_PER_WEEK}) as week_ord",
        )

    def with_labels(self, df: DataFrame, ordinal: str, span: Span) -> DataFrame:
        """Add day or week labels to rows whose ``ordinal`` is in ``span``, dropping those not in the calendar.

        A day gets ``year`` and ``calendar_date``. A week gets the ``year`` and ``week_desc`` of its earliest day.
        """
        labels = ["year", "calendar_date" if ordinal == "date_ord" else "week_desc"]
        first_days = {
            getattr(day, ordinal): day for day in reversed(self._days_in(ordinal, span))
        }
        if len(span) == 1 and first_days:
            return df.withColumns(
                {label: lit(getattr(first_days[span.first], label)) for label in labels}
            )
        date_ords = (
            ", ".join(str(day.date_ord) for day in first_days.values()) or "null"
        )
        return df.join(
            broadcast(
                self.frame.filter(f"date_ord in ({date_ords})").select(ordinal, *labels)
            ),
            ordinal,
        )

    def _days_in(self, ordinal: str, span: Span) -> list[_CalendarDay]:
        return [day for day in self._days if getattr(day, ordinal) in span]

    @cached_property
    def _week_origin(self) -> int:
        """The ``date_ord`` on which week 0 would start; the two ordinals have unrelated origins."""
        offsets = [
            day.date_ord - DAYS_PER_WEEK * day.week_ord for day in self._days
        ] or [0]
        if max(offsets) - min(offsets) >= DAYS_PER_WEEK:
            raise CalendarError(
                "reports for a range of days need weeks of seven consecutive date_ord values"
            )
        return min(offsets)


def _has_consistent_ordinals(
    start: _CalendarDay, start_weekday: int, offset: int, day: _CalendarDay
) -> bool:
    return (
        (day.date_key - start.date_key).days == offset
        and day.date_ord - start.date_ord == offset
        and day.week_ord - start.week_ord == (start_weekday + offset) // DAYS_PER_WEEK
    )
