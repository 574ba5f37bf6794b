"""Clickstream analysis of visitor transitions between products."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, struct, unix_micros

from partpulse.functions.names import is_reportable
from partpulse.functions.times import MICROS_PER_MINUTE
from partpulse.operators.joins import compute_key_salts, salted_join
from partpulse.operators.ordering import Ordering
from partpulse.periods import CLICK_LOG_REPORT_DATE, Span
from partpulse.plans.reports import daily_reports
from partpulse.plans.rules import TRENDING, UNDERPERFORMING, ReportRule
from partpulse.sinks.scratch import eager_checkpoint
from partpulse.sources.click_log import (
    count_daily_clicks,
    deduplicate_clicks,
    merge_click_facts,
)
from partpulse.sources.schemas import CLICK_LOG, PAIR_KEYS
from partpulse.sources.warehouse import Warehouse


def product_click_flows(
    spark: SparkSession,
    source: str,
    as_of: dt.date = CLICK_LOG_REPORT_DATE,
    max_minutes: int = 30,
) -> DataFrame:
    """Aggregate product-to-product transitions to show where lost traffic goes and where trending traffic comes from.

    A transition is two consecutive clicks by the same identified visitor on different products, at most
    ``max_minutes`` apart. ``move_share`` is a flow's share of all transitions from its source product. The flags
    come from the daily reports for ``as_of``, computed with the click log merged into the facts.
    """
    warehouse = Warehouse(spark, source)
    calendar = warehouse.calendar
    clicks = eager_checkpoint(
        deduplicate_clicks(
            warehouse.read(CLICK_LOG).filter(is_reportable()),
            "visitor_id",
            "clicked_at",
        )
    )
    facts = merge_click_facts(warehouse.facts, count_daily_clicks(clicks))
    reports = eager_checkpoint(
        daily_reports(facts, calendar, Span.at(calendar.day_of(as_of))).select(
            "report", *PAIR_KEYS
        )
    )
    flow_aggs = count("*").alias("moves"), count_distinct("visitor_id").alias(
        "visitors"
    )
    flows = eager_checkpoint(
        _click_transitions(clicks, max_minutes)
        .groupBy("earlier", "later")
        .agg(*flow_aggs)
    )

    def with_endpoint_summary(
        df: DataFrame, endpoint: str, rule: ReportRule
    ) -> DataFrame:
        """Add the total transition count of the ``endpoint`` product and whether ``rule`` flags it."""
        totals = flows.groupBy(endpoint).agg(
            count("*").alias("count"), F.sum("moves").alias(f"{endpoint}_moves")
        )
        flagged = reports.filter(rule.applies).select(
            struct(*PAIR_KEYS).alias(endpoint), lit(True).alias(f"{endpoint}_listed")
        )
        return salted_join(
            df,
            totals.drop("count").join(flagged, endpoint, "left"),
            endpoint,
            compute_key_salts(totals, endpoint),
        )

    return with_endpoint_summary(
        with_endpoint_summary(flows, "earlier", UNDERPERFORMING), "later", TRENDING
    ).selectExpr(
        "earlier.mfr_name as from_mfr",
        "earlier.part_number as from_part",
        "later.mfr_name as to_mfr",
        "later.part_number as to_part",
        "moves",
        "visitors",
        "moves / earlier_moves as move_share",
        "earlier_listed is not null as from_underperforming",
        "later_listed is not null as to_trending",
    )


def _click_transitions(clicks: DataFrame, max_minutes: int) -> DataFrame:
    """Return the ``visitor_id`` and the ``earlier`` and ``later`` product of each transition.

    Clicks from a high-volume visitor, such as a crawler, stay distributed across partitions to avoid skew.
    """
    visitor_clicks = clicks.filter("visitor_id is not null").select(
        "visitor_id",
        "click_id",
        unix_micros("clicked_at").alias("micros"),
        struct(*PAIR_KEYS).alias("pair"),
    )
    ordering = Ordering(by=["micros", "click_id"], group=["visitor_id"])
    with_previous_click = ordering.with_previous(
        ordering.in_blocks(visitor_clicks), "previous", struct("micros", "pair")
    )
    transitions = with_previous_click.filter(
        f"previous.pair != pair and micros - previous.micros <= {max_minutes * MICROS_PER_MINUTE}"
    )
    return transitions.selectExpr(
        "visitor_id", "previous.pair as earlier", "pair as later"
    )
