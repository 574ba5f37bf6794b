"""Inclusive ranges of day or week ordinals, and default reporting periods."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

DAYS_PER_WEEK = 7


@dataclass(frozen=True)
class Span:
    """An inclusive range ``first..last`` of ordinals, or of offsets from an as-of ordinal."""

    first: int
    last: int

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(f"span {self} ends before it starts")

    @classmethod
    def at(cls, ordinal: int) -> Span:
        """Return a span containing a single ordinal."""
        return cls(ordinal, ordinal)

    @classmethod
    def covering(cls, *spans: Span) -> Span:
        """Return the smallest span that contains all ``spans``."""
        return cls(min(span.first for span in spans), max(span.last for span in spans))

    @classmethod
    def runs(cls, ordinals: Iterable[int]) -> list[Span]:
        """Merge consecutive ``ordinals`` into spans, in ascending order."""
        unique = set(ordinals)
        starts, ends = (
            sorted(ordinal for ordinal in unique if ordinal + step not in unique)
            for step in (-1, 1)
        )
        return list(map(cls, starts, ends))

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"

    def __iter__(self) -> Iterator[int]:
        return iter(range(self.first, self.last + 1))

    def __len__(self) -> int:
        return self.last - self.first + 1

    def __contains__(self, ordinal: int) -> bool:
        return self.first <= ordinal <= self.last

    def shift(self, offset: int) -> Span:
        """Return this span shifted by ``offset``. Shifting by an as-of ordinal converts offsets to ordinals."""
        return Span(self.first + offset, self.last + offset)

    def reaching(self, offsets: Span) -> Span:
        """Return the span covered by applying ``offsets`` to every ordinal in this span."""
        return Span(self.first + offsets.first, self.last + offsets.last)

    def chunks(self, size: int) -> list[Span]:
        """Split this span into consecutive spans of at most ``size`` ordinals."""
        if size < 1:
            raise ValueError(f"cannot cut span {self} into chunks of {size}")
        return [
            Span(start, min(start + size - 1, self.last))
            for start in range(self.first, self.last + 1, size)
        ]

    def holds(self, column: str) -> Column:
        """Return a predicate that checks whether ``column`` is within this span."""
        return expr(f"{column} between {self.first} and {self.last}")


# Offsets, in weeks, from an as-of week.
HALF_YEAR = Span(-26, -1)
LAST_FOUR_WEEKS = Span(-4, -1)
FOUR_WEEKS_BEFORE = Span(-8, -5)
LAST_WEEK = Span.at(-1)
NEXT_FOUR_WEEKS = Span(0, 3)
# Maximum lookback of a daily report: its history window plus the as-of week.
LOOKBACK_DAYS = DAYS_PER_WEEK * (len(HALF_YEAR) + 1)

# Default reporting periods.
REPORT_DATE = dt.date(2025, 8, 29)
REPORT_WEEK = 451
REPORT_DAYS = Span(4744, 4990)
REPORT_WEEKS = Span(417, 451)
RECORDED_WEEKS = Span(387, 451)
BACKTEST_WEEKS = Span(417, 448)
PERSISTENCE_WEEKS = Span(444, 448)
EARLY_WARNING_WEEK = 447
NIGHTLY_RUN_DATES = (dt.date(2025, 8, 30), dt.date(2025, 8, 31), dt.date(2025, 9, 1))
CLICK_LOG_REPORT_DATE = dt.date(2025, 9, 8)
CLICK_LOG_WEEK = 452
CLOSING_WEEK = 453
# For the catch-up trial run: the day of a snapshot that discards history, and the last day of the following run.
SNAPSHOT_DAY = 4800
INTERIM_DAY = 4899


def utc_today() -> dt.date:
    """Return the current UTC date, used as the default run date for jobs."""
    return dt.datetime.now(dt.UTC).date()
