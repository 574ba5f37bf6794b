"""Deduplicate the raw click log and aggregate it into daily facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, unix_micros

from partpulse.functions.times import MICROS_PER_HOUR, utc_date
from partpulse.sources.schemas import DAY_PAIR_KEYS, PAIR_KEYS

MAX_DELAY_HOURS = 48


def deduplicate_clicks(click_log: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``click_id`` with its UTC date as ``date_key``, its pair and any extra ``columns``.

    Duplicate deliveries are identical in all columns, so partial aggregation can drop them before the shuffle.
    """
    return click_log.select(
        "click_id", utc_date("clicked_at").alias("date_key"), *PAIR_KEYS, *columns
    ).distinct()


def count_daily_clicks(clicks: DataFrame) -> DataFrame:
    """Aggregate the output of ``deduplicate_clicks`` into one fact row per day and pair."""
    return clicks.groupBy(*DAY_PAIR_KEYS).agg(count("*").alias("clicks"))


def merge_click_facts(facts: DataFrame, click_facts: DataFrame) -> DataFrame:
    """Union ``facts`` with counts from ``count_daily_clicks``, which must not already be included in ``facts``."""
    return facts.select(*DAY_PAIR_KEYS, "clicks").unionByName(click_facts)


def is_too_late() -> Column:
    """Return a predicate matching clicks received more than ``MAX_DELAY_HOURS`` after their event time."""
    return (
        unix_micros("received_at") - unix_micros("clicked_at")
        > MAX_DELAY_HOURS * MICROS_PER_HOUR
    )
