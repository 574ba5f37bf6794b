"""Apply corrections (upserts and deletes of daily counts) to the facts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from partpulse.functions.columns import union_all
from partpulse.sources.schemas import DAY_PAIR_KEYS

UPSERT = "upsert"
DELETE = "delete"


def is_valid() -> Column:
    """Return a predicate matching corrections with a known ``op``. It is never null, so it is safe to negate."""
    return coalesce(col("op").isin(UPSERT, DELETE), lit(False))


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest valid correction per day and pair, breaking ties by highest ``correction_id``."""
    latest = F.max(struct("issued_at", "correction_id", "op", "clicks")).alias("winner")
    return (
        corrections.filter(is_valid())
        .groupBy(*DAY_PAIR_KEYS)
        .agg(latest)
        .select(*DAY_PAIR_KEYS, "winner.*")
    )


def merge_corrections(
    facts: DataFrame, latest_corrections: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Apply the output of ``get_latest_corrections`` to ``facts``.

    The result has one row per day and pair, with an ``origin`` of kept, updated or inserted.

    Using a union and one aggregation instead of a join treats null names as equal and pre-aggregates hot keys
    before the shuffle. Co-partitioned inputs are not shuffled again. Their partition keys may include
    ``extra_keys``, which must exist in both inputs and be functionally dependent on the day and pair.
    """
    keys = [*DAY_PAIR_KEYS, *extra_keys]
    combined = union_all(
        [
            facts.selectExpr(*keys, "clicks as counted", "true as is_fact"),
            latest_corrections.selectExpr(
                *keys, "clicks as restated", f"op = '{UPSERT}' as is_upsert"
            ),
        ],
        fill_missing=True,
    )
    aggregated = combined.groupBy(*keys).agg(
        F.sum("counted").alias("counted"),
        F.max("restated").alias("restated"),
        F.max("is_fact").alias("is_fact"),
        F.max("is_upsert").alias("is_upsert"),
    )
    return aggregated.filter("is_upsert is not false").selectExpr(
        *DAY_PAIR_KEYS,
        "if(is_upsert, restated, counted) as clicks",
        "case when is_upsert is null then 'kept' when is_fact then 'updated' else 'inserted' end as origin",
    )
