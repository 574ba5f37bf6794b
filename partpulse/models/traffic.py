"""Detect automated visitors, without labels, from the timing and product diversity of their clicks.

Every click after a visitor's first has a *timing* category: it is that visitor's first click in a new hour,
ten-minute, minute or ten-second bucket, or none of these. It also has a *diversity* category: its product is
new to the visitor or not. The baseline distribution of these categories is learned from the log, weighting
visitors equally so that a crawler cannot dominate it. A visitor is flagged as automated when their distribution
diverges from the baseline and they have enough clicks for the difference to be significant.

The features are derived from distinct counts, so no visitor's clicks are ever sorted or collected.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_distinct,
    exp,
    explode,
    expr,
    floor,
    lit,
    log,
    pmod,
    sequence,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)

from partpulse.functions.columns import conform_to_schema
from partpulse.periods import CLICK_LOG_REPORT_DATE, DAYS_PER_WEEK, Span
from partpulse.plans.reports import daily_reports
from partpulse.plans.rules import TRENDING
from partpulse.sinks.scratch import eager_checkpoint
from partpulse.sources.click_log import (
    count_daily_clicks,
    deduplicate_clicks,
    merge_click_facts,
)
from partpulse.sources.schemas import CLICK_LOG, PAIR_KEYS
from partpulse.sources.warehouse import Warehouse

# Click counts per category, excluding a visitor's first click: five for timing, then two for diversity.
CLICK_KINDS = {
    "new_hour": "active_hours - 1",
    "new_ten_minutes": "ten_minute_slots - active_hours",
    "new_minute": "minute_slots - ten_minute_slots",
    "new_ten_seconds": "ten_second_slots - minute_slots",
    "immediate": "clicks - ten_second_slots",
    "new_product": "products - 1",
    "same_product": "clicks - products",
}
# Human behaviour varies too: a KL divergence up to this many nats per click is not evidence of automation.
HUMAN_DIVERGENCE = 0.35
PRIOR_ODDS = 0.01
# Free parameters of a visitor's distribution, penalised as in the Bayesian information criterion.
MIX_PARAMETERS = 5
MIN_SHARE = 1e-3
SALTS = 256


def automated_traffic_scoring(spark: SparkSession, source: str) -> DataFrame:
    """Return each known visitor's probability of being automated and their kind: person, crawler or repeater."""
    return score_visitors(_visitor_clicks(Warehouse(spark, source).read(CLICK_LOG)))


def trending_without_automated_traffic(
    spark: SparkSession, source: str, as_of: dt.date = CLICK_LOG_REPORT_DATE
) -> DataFrame:
    """Return the click log's trending products, their automated clicks and whether they trend without them."""
    warehouse = Warehouse(spark, source)
    calendar = warehouse.calendar
    day = calendar.day_of(as_of)
    clicks = eager_checkpoint(_visitor_clicks(warehouse.read(CLICK_LOG)))
    facts = merge_click_facts(warehouse.facts, count_daily_clicks(clicks))
    this_week = calendar.within(clicks, Span(day - DAYS_PER_WEEK, day - 1), "date_ord")
    by_pair = _join_automated(this_week, clicks, "left_semi").groupBy(*PAIR_KEYS)
    automated_counts = by_pair.agg(count("*").alias("automated_clicks"))
    trending = daily_reports(facts, calendar, Span.at(day), [TRENDING]).join(
        automated_counts, list(PAIR_KEYS), "left"
    )
    metrics = {
        "clicks_this_week": col("recent_clicks"),
        "threshold": col("historic_mean") + col("historic_stdev"),
        "holds_without_automated": col("margin") > col("automated_clicks"),
    }
    return conform_to_schema(
        trending.fillna(0, "automated_clicks").withColumns(metrics),
        "mfr_name string, part_number string, clicks_this_week bigint, automated_clicks bigint, "
        "threshold decimal(20,4), holds_without_automated boolean",
    )


def filter_human_clicks(click_log: DataFrame) -> DataFrame:
    """Deduplicate a click log and drop the clicks of automated visitors. Anonymous clicks are kept."""
    clicks = eager_checkpoint(_visitor_clicks(click_log))
    return _join_automated(clicks, clicks, "left_anti")


def score_visitors(clicks: DataFrame) -> DataFrame:
    """Score the visitors in ``deduplicate_clicks`` output. Anonymous clicks cannot be attributed and are excluded."""
    profiles = eager_checkpoint(
        _build_visitor_profiles(clicks.filter(col("visitor_id").isNotNull()))
    )
    later_clicks = col("clicks") - 1
    shares = {
        kind: try_divide(expr(count_sql), later_clicks)
        for kind, count_sql in CLICK_KINDS.items()
    }
    mean_shares = profiles.agg(
        *(F.round(avg(share), 6).alias(kind) for kind, share in shares.items())
    ).first()
    baseline = {kind: max(mean_shares[kind] or 0.0, MIN_SHARE) for kind in shares}

    divergence = sum(
        zeroifnull(share * log(share / baseline[kind]))
        for kind, share in shares.items()
    )
    log_bayes_factor = later_clicks * (
        col("divergence") - HUMAN_DIVERGENCE
    ) - MIX_PARAMETERS / 2 * log("clicks")
    is_automated = col("score") > 0.5
    visitor_kind = (
        when(~is_automated, "person")
        .when(shares["new_product"] > baseline["new_product"], "crawler")
        .otherwise("repeater")
    )
    return (
        profiles.withColumn("divergence", divergence)
        .withColumn("score", 1 / (1 + exp(-log_bayes_factor - math.log(PRIOR_ODDS))))
        .withColumns({"is_automated": is_automated, "kind": visitor_kind})
        .select(
            "visitor_id",
            "clicks",
            "products",
            "active_hours",
            "divergence",
            "score",
            "is_automated",
            "kind",
        )
    )


def _visitor_clicks(click_log: DataFrame) -> DataFrame:
    return deduplicate_clicks(click_log, "visitor_id", "clicked_at")


def _join_automated(clicks: DataFrame, all_clicks: DataFrame, how: str) -> DataFrame:
    """Semi or anti join ``clicks`` with the automated visitors, salted because one crawler can dominate the log."""
    automated = score_visitors(all_clicks).filter("is_automated")
    replicated = automated.select(
        "visitor_id", explode(sequence(lit(0), lit(SALTS - 1))).alias("salt")
    )
    salted = clicks.withColumn("salt", pmod(F.hash("click_id"), SALTS))
    return salted.join(replicated, ["visitor_id", "salt"], how).drop("salt")


def _build_visitor_profiles(clicks: DataFrame) -> DataFrame:
    """Count each visitor's clicks, distinct products and distinct time slots at each granularity."""
    epoch_seconds = unix_seconds("clicked_at")

    def count_distinct_slots(slot_seconds: int) -> Column:
        slot = (pmod(epoch_seconds, 600) / slot_seconds).cast("int")
        return bit_count(
            bit_or(call_function("shiftleft", lit(1).cast("bigint"), slot))
        )

    per_ten_minutes = clicks.groupBy(
        "visitor_id", floor(epoch_seconds / 600).alias("slot")
    ).agg(
        count("*").alias("clicks"),
        count_distinct_slots(60).alias("minute_slots"),
        count_distinct_slots(10).alias("ten_second_slots"),
    )
    timing_features = per_ten_minutes.groupBy("visitor_id").agg(
        F.sum("clicks").alias("clicks"),
        count_distinct(floor(col("slot") / 6)).alias("active_hours"),
        count("*").alias("ten_minute_slots"),
        F.sum("minute_slots").alias("minute_slots"),
        F.sum("ten_second_slots").alias("ten_second_slots"),
    )
    products = clicks.select("visitor_id", *PAIR_KEYS).distinct()
    return timing_features.join(
        products.groupBy("visitor_id").agg(count("*").alias("products")), "visitor_id"
    )
