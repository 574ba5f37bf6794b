"""Approximate nearest neighbours by cosine similarity, using sorted random-hyperplane LSH codes.

Vectors at a small angle tend to lie on the same side of a random hyperplane (Charikar 2002), so sorting by
the sign bits of many hyperplanes brings them close together. The sorted vectors are split into blocks of equal
size and searched block by block, under several independent sets of hyperplanes. Because blocks are split by
exact rank and not by code, a dense cluster of vectors produces more blocks, never a larger one.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from partpulse.operators.groups import top_per_group
from partpulse.operators.ordering import Ordering

# Serialize this module with each task, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS = 512
# One more ordering is added each time the number of blocks doubles, which keeps recall stable.
MIN_ORDERINGS = 4


def nearest_neighbours(
    points: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each ``id``: ``neighbour_id``, ``similarity`` and ``rank``.

    ``points`` must have a unique ``id`` and a unit-length ``vector``, and should be cheap to read again.
    Similarities are exact. The result does not depend on input partitioning or the number of shuffle partitions.
    """
    num_points = points.count()
    num_blocks = max(num_points // block_rows, 1)
    add_codes = partial(
        _with_codes, orderings=MIN_ORDERINGS + (num_blocks - 1).bit_length()
    )
    encoded = points.select("id", "vector").mapInArrow(
        add_codes, "ordering int, code bigint, id bigint, vector binary"
    )
    by_code = Ordering(by=["code", "id"], group=["ordering"])
    ranked = by_code.with_running_sums(by_code.in_blocks(encoded), place=lit(1))
    blocks = ranked.selectExpr(
        "ordering",
        f"(place - 1) * {num_blocks} div place_total as block",
        "id",
        "vector",
    )

    def search(block: pa.Table) -> pa.Table:
        return _search_block(block.sort_by("id"), k)

    matches = blocks.groupBy("ordering", "block").applyInArrow(
        search, "id long, neighbour_id long, similarity double"
    )
    deduped = (
        matches.repartition("id")
        .groupBy("id", "neighbour_id")
        .agg(F.max("similarity").alias("similarity"))
    )
    return top_per_group(
        deduped, ["id"], [desc("similarity"), "neighbour_id"], k, rank="rank"
    )


def _with_codes(
    batches: Iterator[pa.RecordBatch], orderings: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
        dim = vectors.shape[1]
        packed = pa.array([vector.tobytes() for vector in vectors], pa.binary())
        for ordering in range(orderings):
            planes = np.linalg.qr(
                np.random.default_rng(ordering).normal(size=(dim, min(dim, 62)))
            )[0]
            # Decode the sign bits as a Gray code, so consecutive codes differ on only one hyperplane.
            bits = np.cumsum(vectors @ planes > 0, axis=1) % 2
            code = bits @ (1 << np.arange(planes.shape[1])[::-1])
            columns = {
                "ordering": np.full(len(batch), ordering, np.int32),
                "code": code,
            }
            yield pa.record_batch(columns | {"id": batch["id"], "vector": packed})


def _search_block(block: pa.Table, k: int) -> pa.Table:
    ids = block["id"].to_numpy()
    vectors = np.frombuffer(b"".join(block["vector"].to_pylist())).reshape(len(ids), -1)
    similarity = vectors @ vectors.T
    np.fill_diagonal(similarity, -np.inf)
    k = min(k, len(ids) - 1)
    rows = np.repeat(np.arange(len(ids)), k)
    top_k = np.argpartition(-similarity, k)[:, :k].ravel()
    return pa.table(
        {
            "id": ids[rows],
            "neighbour_id": ids[top_k],
            "similarity": similarity[rows, top_k].clip(-1, 1),
        }
    )
