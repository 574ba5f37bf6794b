"""Deduplicate the product catalog, which may list a manufacturer/part pair more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by

from partpulse.sources.schemas import PAIR_KEYS


def get_latest_entries(catalog: DataFrame, *columns: str) -> DataFrame:
    """Return one row per pair with its highest ``product_id`` and the given ``columns`` from that entry."""
    latest_values = (max_by(column, "product_id").alias(column) for column in columns)
    return catalog.groupBy(*PAIR_KEYS).agg(
        F.max("product_id").alias("product_id"), *latest_values
    )
