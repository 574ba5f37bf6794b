"""Link demand to the catalog through fuzzy name matching and product replacement chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, zeroifnull

from partpulse.functions.columns import conform_to_schema
from partpulse.functions.names import NORMALIZED_PAIR, with_normalized_names
from partpulse.operators import series
from partpulse.operators.chains import resolve_chains
from partpulse.operators.groups import with_group_totals
from partpulse.operators.near_matches import join_within_one_edit
from partpulse.periods import FOUR_WEEKS_BEFORE, LAST_FOUR_WEEKS, REPORT_WEEK, Span
from partpulse.sinks.scratch import eager_checkpoint
from partpulse.sources.catalog import get_latest_entries
from partpulse.sources.schemas import CATALOG, PAIR_KEYS
from partpulse.sources.warehouse import Warehouse


def uncatalogued_pair_matching(spark: SparkSession, source: str) -> DataFrame:
    """For each clicked pair missing from the catalog, count the entries within edit distance 1 and pick the closest.

    Matching ignores leading and trailing spaces and ASCII case. Ties are broken by the highest product ID.
    """
    warehouse = Warehouse(spark, source)
    catalog = warehouse.read(CATALOG)
    join_keys = list(NORMALIZED_PAIR)
    product_clicks = (
        warehouse.reportable_facts()
        .groupBy(*PAIR_KEYS)
        .agg(zeroifnull(F.sum("clicks")).alias("total_clicks"))
    )
    uncatalogued = eager_checkpoint(
        with_normalized_names(
            product_clicks.join(catalog, list(PAIR_KEYS), "left_anti")
        )
    )
    entries = (
        with_normalized_names(catalog)
        .groupBy(*join_keys)
        .agg(count("*").alias("entries"), F.max("product_id").alias("product_id"))
    )
    matches = (
        join_within_one_edit(
            uncatalogued.select(*join_keys).distinct(), entries, join_keys
        )
        .groupBy(*join_keys)
        .agg(
            F.sum("entries").alias("candidates"),
            max_by("product_id", struct(-col("distance"), "product_id")).alias(
                "product_id"
            ),
            F.min("distance").alias("distance"),
        )
    )
    with_matches = uncatalogued.join(matches, join_keys, "left").fillna(0, "candidates")
    return with_matches.select(
        *PAIR_KEYS, "total_clicks", "candidates", "product_id", "distance"
    )


def replacement_chain_demand(
    spark: SparkSession, source: str, week: int = REPORT_WEEK
) -> DataFrame:
    """Return each catalog entry's final successor and chain click totals, to separate lost from transferred demand.

    An entry whose replacement chain contains a cycle has no successor or chain totals.
    """
    warehouse = Warehouse(spark, source)
    catalog = warehouse.read(CATALOG)
    earlier_weeks = FOUR_WEEKS_BEFORE.shift(week)
    recent_weeks = LAST_FOUR_WEEKS.shift(week)
    demand = (
        warehouse.reportable_facts(Span.covering(earlier_weeks, recent_weeks))
        .groupBy(*PAIR_KEYS)
        .agg(
            series.clicks_in(earlier_weeks).alias("own_earlier"),
            series.clicks_in(recent_weeks).alias("own_recent"),
        )
        .join(get_latest_entries(catalog), list(PAIR_KEYS))
        .drop(*PAIR_KEYS)
    )
    successors = resolve_chains(catalog, "product_id", "replaced_by").withColumnRenamed(
        "end_id", "final_product_id"
    )
    entries = successors.join(demand, "product_id", "left").fillna(
        0, ["own_earlier", "own_recent"]
    )
    return conform_to_schema(
        with_group_totals(
            entries,
            "final_product_id",
            chain_recent="own_recent",
            chain_earlier="own_earlier",
        ),
        "product_id bigint, final_product_id bigint, hops int, own_recent bigint, chain_recent bigint, "
        "chain_earlier bigint",
    )
