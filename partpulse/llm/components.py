"""Connected components by hooking and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, greatest, least

from partpulse.operators.joins import ROWS_PER_SALT, compute_key_salts, salted_join
from partpulse.sinks.scratch import Materializer


def connected_components(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Given edges from a ``node`` to a smaller ``parent``, return one edge per such node to its component's minimum.

    Each iteration points every node at its minimum parent's minimum parent, and hooks its other parents to its
    minimum parent. This halves the tree depth, and only unresolved nodes are looked up. Each iteration and the
    result are written to tables with ``materialize``.
    """
    while True:
        edges = materialize(edges.filter("node != parent").distinct())
        endpoints = edges.selectExpr(
            "stack(2, node, parent, parent, null) as (node, parent)"
        )
        node_stats = endpoints.groupBy("node").agg(
            F.min("parent").alias("least"),
            count("parent").alias("parents"),
            count("*").alias("count"),
        )
        is_unresolved = expr("parents > 0 and count > 1")
        unresolved_or_skewed = materialize(
            node_stats.filter(is_unresolved | (col("count") > ROWS_PER_SALT))
        )
        unresolved = unresolved_or_skewed.filter(is_unresolved).select("node", "least")
        if unresolved.isEmpty():
            return edges
        salts = compute_key_salts(unresolved_or_skewed, "node")
        with_min_parent = salted_join(edges, unresolved, "node", salts, "left")
        with_grandparent = salted_join(
            with_min_parent,
            unresolved.toDF("parent", "onward"),
            "parent",
            salts.toDF("parent", "salts"),
            "left",
        )
        src = expr("if(least < parent, least, node)")
        dst = coalesce("onward", "parent")
        edges = with_grandparent.select(
            greatest(src, dst).alias("node"), least(src, dst).alias("parent")
        )
