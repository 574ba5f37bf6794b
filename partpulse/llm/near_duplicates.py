"""Cluster near-duplicate documents using ProbMinHash signatures, LSH banding and exact verification.

Exact duplicates are collapsed first. Texts that share a signature band fall into the same bucket, and buckets with
the same minimum member, their *pivot*, form a neighbourhood. Each task links the texts in a neighbourhood and
returns at most one row per text, never all pairs.

An oversized neighbourhood is split into blocks, with the pivot replicated to each. This resolves a near-duplicate
group of any size in linear work, provided that one of its pivots belongs to it. Groups that only share a passage are
pruned next, since texts with too much singleton shingle weight cannot match. The remaining *unmatched* texts, those
not yet connected to their neighbourhood's largest cluster, are compared with every block so that no edge is missed.
That work grows with the number of unmatched texts times the neighbourhood size, and is spread over many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from partpulse.llm.batches import annotate
from partpulse.llm.components import connected_components
from partpulse.llm.corpus import (
    decodable_text,
    document_key,
    doc_id_from_key,
    unique_column_name,
    join_results,
)
from partpulse.llm.lonely_shingles import singleton_shingle_weights
from partpulse.llm.prob_minhash import WeightedShingles
from partpulse.llm.words import SHINGLE_WORDS
from partpulse.operators.joins import compute_key_salts, narrow_to, salted_join
from partpulse.sinks.scratch import Materializer, eager_checkpoint, scratch_tables

# Verify a candidate unless its estimated similarity is more than this many standard errors below the threshold.
_ESTIMATE_ERRORS = 4.5
# Fixed per-text overhead counted towards the block size, which also bounds the number of texts per block.
_BYTES_PER_TEXT = 8192
_ROUNDING = 1e-9


@dataclass(frozen=True)
class NearDuplicates:
    """Cluster texts by linking pairs whose shingles have a probability Jaccard similarity of at least ``threshold``.

    Each cluster (class) is a connected component. With the default bands, the false negative rate is 1 in 20,000 at
    similarity 0.8 and 1 in two million at 0.85; use shorter bands for a lower threshold. Each task holds up to two
    blocks of about ``block_bytes``. The block size does not affect the clusters.

    Comparison ignores case and spacing, and texts are never truncated. A text shorter than a shingle counts as one
    shingle, so null, empty and blank texts form one cluster. A cluster's canonical document has the lowest ``doc_id``,
    with nulls last and ties broken by text hash. Rows with the same id and text count as one document.
    """

    threshold: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    bands: int = 25
    band_registers: int = 5
    block_bytes: int = 2**21

    def classes(self, docs: DataFrame) -> DataFrame:
        """Add ``class_id``, the cluster's canonical ``doc_id``, and ``is_first``, true for the canonical document."""
        canonical = col("first")
        columns = [
            doc_id_from_key(canonical).alias("class_id"),
            (canonical == col("document")).alias("is_first"),
        ]
        return join_results(docs, self._firsts(docs).select("document", *columns))

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return one row per cluster, taken from its canonical document."""
        key = unique_column_name(docs, "document")
        keyed = docs.withColumn(key, document_key())
        canonical = self._firsts(docs).filter("document = first")
        unique, duplicated = (
            canonical.filter(cond).select(col("document").alias(key))
            for cond in ("rows = 1", "rows > 1")
        )
        result = keyed.join(unique.hint("shuffle_hash"), key, "left_semi")
        # dropDuplicates sorts rows with their full text, so apply it only to duplicated keys.
        if not duplicated.isEmpty():
            result = result.union(
                narrow_to(keyed, duplicated)
                .dropDuplicates([key])
                .join(duplicated, key, "left_semi")
            )
        return result.drop(key)

    def _firsts(self, docs: DataFrame) -> DataFrame:
        """Return each ``document`` key with its row count (``rows``) and its cluster's canonical key (``first``)."""
        keyed = docs.select(document_key().alias("document"), decodable_text())
        hashed = annotate(keyed, self._signatures, "signature binary")
        with scratch_tables(docs.sparkSession) as materialize:
            rows = materialize(
                hashed.select(
                    "document", unhex(sha2("text", 256)).alias("digest"), "signature"
                )
            )
            dedup_aggs = F.min("document").alias("document"), first("signature").alias(
                "signature"
            )
            texts = materialize(
                rows.groupBy("digest").agg(*dedup_aggs, count("*").alias("count"))
            )

            roots = self._roots(
                self._candidates(keyed, texts, materialize), materialize
            )
            canonical = _with_canonical_key(texts, roots).select("digest", "first")
            counts = rows.groupBy("document", "digest").agg(count("*").alias("rows"))
            return eager_checkpoint(
                salted_join(
                    counts, canonical, "digest", compute_key_salts(texts, "digest")
                ).drop("digest")
            )

    def _signatures(self, texts: list[str]) -> list[list[bytes]]:
        signatures = WeightedShingles(texts, self.shingle_words).signatures(
            self.bands * self.band_registers
        )
        return [[signature.tobytes() for signature in signatures]]

    def _candidates(
        self, keyed: DataFrame, texts: DataFrame, materialize: Materializer
    ) -> DataFrame:
        """Return the distinct texts that share an LSH bucket, with their signature, size (``load``) and ``pivots``."""
        width = 2 * self.band_registers
        band_hashes = (
            xxhash64(lit(i), substring("signature", i * width + 1, width))
            for i in range(self.bands)
        )
        buckets = texts.select(
            _member_id(), explode(array(*band_hashes)).alias("bucket")
        )
        bucket_sizes = buckets.groupBy("bucket").agg(
            F.min("member").alias("pivot"), count("*").alias("count")
        )
        shared = materialize(bucket_sizes.filter("count > 1"))
        collisions = salted_join(
            buckets, shared.drop("count"), "bucket", compute_key_salts(shared, "bucket")
        )
        members = materialize(
            collisions.groupBy("member").agg(collect_set("pivot").alias("pivots"))
        )

        signatures = (
            texts.select("document", "signature", _member_id())
            .join(members, "member")
            .drop("member")
        )
        docs = narrow_to(
            keyed.select("*", _member_id()), members.select("member")
        ).dropDuplicates(["document"])
        return materialize(
            docs.join(signatures, "document").withColumn(
                "load", octet_length("text") + _BYTES_PER_TEXT
            )
        )

    def _roots(self, candidates: DataFrame, materialize: Materializer) -> DataFrame:
        """Map each non-canonical ``node`` to its ``parent``, the canonical text of its cluster."""
        neighbours = candidates.select(
            "document", "load", explode("pivots").alias("pivot")
        )
        sizes = neighbours.groupBy("pivot").agg(
            F.sum("load").alias("load"), count("*").alias("count")
        )
        oversized = materialize(
            sizes.select("pivot", self._blocks("load").alias("blocks"), "count").filter(
                "blocks > 1"
            )
        )
        sized = salted_join(
            neighbours,
            oversized,
            "pivot",
            compute_key_salts(oversized, "pivot"),
            "left",
        ).fillna({"blocks": 1})
        hash_block = array(pmod(F.hash("document"), "blocks"))
        tiles = when(
            _member_id() == col("pivot"), sequence(lit(0), col("blocks") - 1)
        ).otherwise(hash_block)
        initial_clusters = sized.withColumn("first", col("document"))
        roots = connected_components(
            self._link_tiles(initial_clusters, tiles, candidates), materialize
        )
        if oversized.isEmpty():
            return roots
        members = materialize(
            _with_canonical_key(
                sized.filter("blocks > 1").select(
                    "pivot", "document", "load", _member_id()
                ),
                roots,
            )
        )
        return self._with_strays_linked(roots, members, candidates, materialize)

    def _with_strays_linked(
        self,
        roots: DataFrame,
        members: DataFrame,
        candidates: DataFrame,
        materialize: Materializer,
    ) -> DataFrame:
        """Update ``roots`` by comparing each block of unmatched texts with every block in its neighbourhood.

        Blocks of the largest cluster are already connected, so they are not compared with each other.
        """
        if self._unsettled(members).isEmpty():
            return roots
        weights = singleton_shingle_weights(
            materialize(candidates.join(members, "member", "left_semi")),
            self.shingle_words,
        )
        unmatchable = weights.filter(
            col("lonely_weight") > 1 - self.threshold + _ROUNDING
        )
        neighbours = materialize(members.join(unmatchable, "member", "left_anti"))
        unresolved = materialize(self._unsettled(neighbours))
        if unresolved.isEmpty():
            return roots
        is_unmatched = col("first") != col("largest")
        unmatched_blocks = col("stray_blocks")
        blocks = col("blocks")
        doc_hash = F.hash("document")
        block_id = when(is_unmatched, pmod(doc_hash, unmatched_blocks)).otherwise(
            unmatched_blocks + pmod(doc_hash, blocks - unmatched_blocks)
        )
        paired_blocks = sequence(
            lit(0), when(is_unmatched, blocks).otherwise(unmatched_blocks) - 1
        )
        tiles = transform(
            paired_blocks,
            lambda other: least(block_id, other) * blocks + greatest(block_id, other),
        )
        sized = salted_join(
            neighbours, unresolved, "pivot", compute_key_salts(unresolved, "pivot")
        )
        return connected_components(
            roots.unionByName(self._link_tiles(sized, tiles, candidates)), materialize
        )

    def _unsettled(self, members: DataFrame) -> DataFrame:
        """Return neighbourhoods with unmatched texts, their block counts and the ``largest`` cluster's canonical key."""
        clusters = members.groupBy("pivot", "first").agg(
            F.sum("load").alias("load"), count("*").alias("count")
        )
        unmatched_blocks = self._blocks("sum(load) - max(load)")
        sizes = clusters.groupBy("pivot").agg(
            F.max(struct("load", "first"))["first"].alias("largest"),
            unmatched_blocks.alias("stray_blocks"),
            (unmatched_blocks + self._blocks("max(load)")).alias("blocks"),
            F.sum("count").alias("count"),
        )
        return sizes.filter("stray_blocks > 0")

    def _blocks(self, size_expr: str) -> Column:
        return ceil(expr(size_expr) / self.block_bytes)

    def _link_tiles(
        self, neighbours: DataFrame, tiles: Column, candidates: DataFrame
    ) -> DataFrame:
        """Replicate ``neighbours`` and their texts to their ``tiles``, then merge matching clusters within each tile.

        Clusters are identified by their current canonical key, ``first``. Returns edges from one such key (``node``)
        to a smaller one (``parent``).
        """
        exploded = neighbours.select(
            "pivot", "document", "first", explode(tiles).alias("tile")
        )
        joined = exploded.join(
            candidates.select("document", "signature", "text"), "document"
        )
        schema = exploded.selectExpr(
            "first as node", "first as parent"
        ).schema.toNullable()

        def link_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("first")
            _, starts, inverse = np.unique(
                tile["label"].to_numpy(), return_index=True, return_inverse=True
            )
            parents = self._local_classes(
                tile["text"].to_pylist(), tile["signature"].to_pylist(), starts[inverse]
            )
            merged = starts[parents[starts] != starts]
            return pa.table(
                {
                    "node": tile["first"].take(merged),
                    "parent": tile["first"].take(parents[merged]),
                }
            )

        return (
            joined.withColumn("label", xxhash64("first"))
            .groupBy("pivot", "tile")
            .applyInArrow(link_tile, schema)
        )

    def _local_classes(
        self, texts: list[str], packed: list[bytes], initial_labels: np.ndarray
    ) -> np.ndarray:
        """Label each text with the lowest index in its connected component, starting from ``initial_labels``."""
        signatures = np.frombuffer(b"".join(packed), "<u2").reshape(
            len(texts), self.bands, self.band_registers
        )
        std_error = np.sqrt(self.threshold * (1 - self.threshold) / signatures[0].size)
        min_similarity = self.threshold - _ROUNDING
        labels, shingles = initial_labels.copy(), None
        for i in range(1, len(texts)):
            candidates = np.flatnonzero(labels[:i] != labels[i])
            matches = signatures[candidates] == signatures[i]
            passes_estimate = (
                matches.mean(axis=(1, 2))
                >= min_similarity - _ESTIMATE_ERRORS * std_error
            )
            candidates = candidates[passes_estimate][
                matches[passes_estimate].all(axis=2).any(axis=1)
            ]
            if candidates.size:
                shingles = shingles or WeightedShingles(texts, self.shingle_words)
            # Computing upper bounds for all texts costs about as much as verifying a tenth of them.
            if candidates.size > 1 + len(texts) // 10:
                candidates = candidates[
                    shingles.ceilings(i)[candidates] >= min_similarity
                ]
            for j in candidates:
                low, high = sorted(labels[[i, j]])
                if low != high and shingles.similarity(i, j) >= min_similarity:
                    labels[labels == high] = low
        return labels


def _with_canonical_key(texts: DataFrame, roots: DataFrame) -> DataFrame:
    """Add ``first``, the canonical key of each ``document``'s cluster."""
    joined = texts.join(roots.withColumnRenamed("node", "document"), "document", "left")
    return joined.withColumn("first", coalesce("parent", "document")).drop("parent")


def _member_id() -> Column:
    """Hash the document key into a compact surrogate key."""
    return xxhash64("document").alias("member")
