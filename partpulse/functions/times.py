"""UTC date and timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import date_add, expr, lit

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Load cutoff: the nightly reports include facts loaded before this UTC hour.
REPORT_HOUR = 6


def utc_date(timestamp: str, day_start_hour: int = 0) -> Column:
    """Return the UTC date of ``timestamp``, with each day starting at ``day_start_hour``."""
    micros = f"(unix_micros({timestamp}) - {day_start_hour * MICROS_PER_HOUR})"
    return expr(
        f"date_from_unix_date(int(({micros} - pmod({micros}, {MICROS_PER_DAY})) div {MICROS_PER_DAY}))"
    )


def utc_timestamp(date: dt.date, hour: int = 0) -> Column:
    """Return a timestamp literal for ``hour`` UTC on ``date``."""
    return lit(dt.datetime.combine(date, dt.time(hour), dt.UTC))


def first_report_date() -> Column:
    """Return the date of the first nightly report whose load cutoff is after the fact's ``loaded_at``."""
    return date_add(utc_date("loaded_at", REPORT_HOUR), 1)
