"""Resolve chains of links by pointer jumping, in a number of iterations logarithmic in the longest chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from partpulse.functions.columns import union_all
from partpulse.operators.joins import compute_key_salts, salted_join
from partpulse.sinks.scratch import eager_checkpoint, scratch_tables


def resolve_chains(nodes: DataFrame, key: str, link: str) -> DataFrame:
    """Follow ``link`` from each node until it is null or dangling. ``key`` must be unique and non-null.

    The result has ``key``, the terminal node as ``end_id`` and the number of links followed as ``hops``.
    For a walk that enters a cycle both are null, and ``loop_id`` is the smallest key in that cycle.
    """
    walks = nodes.selectExpr(
        f"{key} as start_id",
        f"{key} as last_id",
        f"{link} as next_id",
        "0L as hops",
        f"{key} as least_id",
        f"if(false, {key}, null) as loop_id",
    )
    finished = []
    with scratch_tables(nodes.sparkSession) as materialize:
        while not (active_walks := walks.filter("next_id is not null")).isEmpty():
            extended = materialize(
                _extend(active_walks, known=union_all([*finished, walks]))
            )
            finished.append(walks.filter("next_id is null"))
            walks = extended
        walks = eager_checkpoint(union_all([*finished, walks]))
    return walks.selectExpr(
        f"start_id as {key}",
        "if(loop_id is null, last_id, null) as end_id",
        "if(loop_id is null, hops, null) as hops",
        "loop_id",
    )


def _extend(walks: DataFrame, known: DataFrame) -> DataFrame:
    """Extend each active walk with the ``known`` walk that starts at its ``next_id``.

    Two consecutive segments with the same minimum key have visited that node twice. A full cycle lies
    between those visits, so that key is the cycle's minimum.
    """
    successors = known.select(
        col("start_id").alias("next_id"), struct("*").alias("onward")
    )
    # Salt the join: chains merge, so many walks can share one next_id.
    joined = salted_join(
        walks,
        successors,
        "next_id",
        compute_key_salts(walks.groupBy("next_id").count(), "next_id"),
        "left",
    )
    loop_id = "coalesce(loop_id, onward.loop_id, if(least_id = onward.least_id, least_id, null))"
    return joined.selectExpr(
        "start_id",
        "coalesce(onward.last_id, last_id) as last_id",
        f"if({loop_id} is null, onward.next_id, null) as next_id",
        "hops + coalesce(onward.hops + 1, 0) as hops",
        "least(least_id, onward.least_id) as least_id",
        f"{loop_id} as loop_id",
    )
