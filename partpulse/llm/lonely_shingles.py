"""Compute the fraction of each text's weight on singleton shingles, which occur in no other text.

The remaining weight is an upper bound on similarity to that text, which prunes pages that only share a template or
a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, zeroifnull

from partpulse.llm.batches import CHUNK_BYTES, chunks, prepare_workers
from partpulse.llm.prob_minhash import WeightedShingles
from partpulse.llm.words import group_ids
from partpulse.session import get_shuffle_partitions

_ENTRY_DTYPE = np.dtype([("shingle", "<u8"), ("member", "<i8"), ("weight", "<f8")])
_TEXT_BYTES_PER_BUCKET = 16 * CHUNK_BYTES


def singleton_shingle_weights(texts: DataFrame, width: int) -> DataFrame:
    """Return each ``member``'s total singleton shingle weight (at most 1) as ``lonely_weight``.

    Shingles are ``width`` words long. Members whose ``text`` has no singleton shingles are omitted.

    Shingles are hash-partitioned into buckets of bounded size and shuffled as packed bytes. Map-side deduplication
    emits a frequent shingle only once per chunk.
    """
    prepare_workers(texts.sparkSession)
    (total_bytes,) = texts.agg(zeroifnull(F.sum(octet_length("text")))).first()
    num_buckets = np.uint64(
        max(
            total_bytes // _TEXT_BYTES_PER_BUCKET,
            get_shuffle_partitions(texts.sparkSession),
        )
    )

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in chunks(batch["text"])
        ):
            shingles = WeightedShingles(chunk["text"].to_pylist(), width)
            members = chunk["member"].to_numpy()[group_ids(shingles.bounds)]
            entries = _merge_entries(
                np.rec.fromarrays(
                    [shingles.hashes, members, shingles.weights], _ENTRY_DTYPE
                )
            )
            entries = entries[np.argsort(entries["shingle"] % num_buckets)]
            bucket_ids, starts = np.unique(
                entries["shingle"] % num_buckets, return_index=True
            )
            packed = [part.tobytes() for part in np.split(entries, starts[1:])]
            yield pa.record_batch(
                {"lot": bucket_ids.astype(np.int64), "entries": packed}
            )

    def sum_singleton_weights(bucket: pa.Table) -> pa.Table:
        entries = _merge_entries(
            np.frombuffer(b"".join(bucket["entries"].to_pylist()), _ENTRY_DTYPE)
        )
        singletons = entries[entries["weight"] > 0]
        members, inverse = np.unique(singletons["member"], return_inverse=True)
        return pa.table(
            {
                "member": members,
                "weight": np.bincount(inverse, singletons["weight"]).astype(float),
            }
        )

    bucketed = texts.select("member", "text").mapInArrow(
        partition_shingles, "lot long, entries binary"
    )
    partial_sums = bucketed.groupBy("lot").applyInArrow(
        sum_singleton_weights, "member long, weight double"
    )
    return partial_sums.groupBy("member").agg(F.sum("weight").alias("lonely_weight"))


def _merge_entries(entries: np.ndarray) -> np.ndarray:
    """Deduplicate entries by shingle, zeroing the weight of any shingle with more than one entry."""
    _, first_indices, counts = np.unique(
        entries["shingle"], return_index=True, return_counts=True
    )
    merged = np.asarray(entries)[first_indices]
    merged["weight"] *= counts == 1
    return merged
