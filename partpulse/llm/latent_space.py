"""Latent semantic analysis of passages: TF-IDF over hashed words, reduced by a distributed randomized SVD.

The passage matrix stays on the executors, which multiply a random sketch by the matrix and its transpose. Only the
fixed-size product is collected to the driver for orthogonalization (Halko, Martinsson and Tropp, 2011).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from partpulse.llm.batches import chunks, prepare_workers, release_memory
from partpulse.llm.corpus import decodable_text
from partpulse.llm.words import LETTER_OR_DIGIT, Words, group_bounds, group_ids
from partpulse.sinks.scratch import scratch_tables

NUM_TERMS = 2**14
STRIDE_WORDS = 16
PASSAGE_WORDS = 2 * STRIDE_WORDS
RANK = 128

_PADDING = 0
_OVERSAMPLING = 8
_STRIDES_PER_BATCH = 2**14
_CACHE_BLOCK_ROWS = 512
_STRIDE_BYTES = 2 * STRIDE_WORDS


class Passages:
    """Texts split into padded, fixed-length ``strides`` of term IDs. Two consecutive strides form a passage.

    Terms are deduplicated within each stride so that a heavily repeated word cannot dominate.
    Passage ``p`` starts at stride ``firsts[p]``, at word offset ``offsets[p]`` in text ``owners[p]``.
    """

    def __init__(self, texts: Sequence[str]) -> None:
        self.words = Words.of(texts, LETTER_OR_DIGIT)
        word_counts = np.diff(self.words.bounds)
        stride_counts = np.maximum(-(-word_counts // STRIDE_WORDS), 2) * (
            word_counts > 0
        )
        terms = 1 + (
            (self.words.hashes >> np.uint64(32)) * np.uint64(NUM_TERMS - 1)
            >> np.uint64(32)
        ).astype(np.int32)
        pad_positions = np.repeat(
            self.words.bounds[1:], stride_counts * STRIDE_WORDS - word_counts
        )
        self.strides = np.sort(
            np.insert(terms, pad_positions, _PADDING).reshape(-1, STRIDE_WORDS)
        )
        self.strides[:, 1:][self.strides[:, 1:] == self.strides[:, :-1]] = _PADDING
        bounds = group_bounds(stride_counts)
        text_ids = group_ids(bounds)
        self.firsts = np.flatnonzero(text_ids[:-1] == text_ids[1:])
        self.owners = text_ids[self.firsts]
        self.offsets = (self.firsts - bounds[self.owners]) * STRIDE_WORDS


@dataclass(frozen=True)
class LatentSpace:
    """LSA model. ``term_vectors`` holds the contribution of one occurrence of each term to a passage embedding."""

    term_vectors: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, queries: DataFrame, rank: int = RANK) -> LatentSpace:
        """Fit a latent space for searching ``docs`` for the texts in ``queries``.

        Term frequencies are counted over all documents. The SVD covers all query and document passages, giving both
        sets the same total weight. Texts are tokenized once and materialized for reuse across passes.
        """
        prepare_workers(docs.sparkSession)
        with scratch_tables(docs.sparkSession) as materialize:
            texts = materialize(
                _stride_rows(queries, is_sought=True).union(
                    _stride_rows(docs, is_sought=False)
                )
            )
            frequencies = _stride_frequencies(texts.filter("not is_sought"))
            idf = np.log((frequencies[_PADDING] + 2) / (frequencies + 1)) * (
                np.arange(NUM_TERMS) != _PADDING
            )

            passage_counts = {True: 1, False: 1} | dict(
                texts.groupBy("is_sought").sum("passages").collect()
            )
            weight = when(col("is_sought"), 1 / passage_counts[True]).otherwise(
                1 / passage_counts[False]
            )
            matrix = texts.select("strides", weight.alias("weight"))
            basis = np.linalg.qr(_sketched_gram(matrix, idf, rank + _OVERSAMPLING)).Q
            eigenvalues, eigenvectors = np.linalg.eigh(
                _projected_gram(matrix, idf, basis)
            )
        top_components = np.flatnonzero(eigenvalues > 1e-6 * eigenvalues.max())[-rank:]
        # The few strong components from common words would dominate cosine similarity, so damp them to the weight
        # of one query passage. Weaker components are not scaled up, as they would overwhelm a small benchmark.
        damping = np.sqrt(
            np.maximum(eigenvalues[top_components] * passage_counts[True], 1)
        )
        return cls(
            (idf[:, None] * (basis @ eigenvectors[:, top_components]) / damping).astype(
                np.float32
            )
        )

    def embed(self, passages: Passages) -> np.ndarray:
        """Return an L2-normalized embedding per passage, or a zero vector if all its words are out of vocabulary."""
        stride_vectors = _row_sums(self.term_vectors, passages.strides)
        vectors = stride_vectors[passages.firsts] + stride_vectors[passages.firsts + 1]
        vectors /= np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-12)[
            :, None
        ]
        return vectors


def _row_sums(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the rows of ``table`` selected by each row of ``indices``, working in cache-sized blocks."""
    sums = np.empty((len(indices), table.shape[1]), table.dtype)
    columns = indices.T.astype(np.intp)
    step = max(_CACHE_BLOCK_ROWS // indices.shape[1], 1)
    for start in range(0, len(indices), step):
        np.add.reduce(
            table.take(columns[:, start : start + step], axis=0),
            out=sums[start : start + step],
        )
    return sums


def _add_by_term(totals: np.ndarray, strides: np.ndarray, vectors: np.ndarray) -> None:
    """Scatter-add each stride's vector into the ``totals`` of its terms (the transpose of ``_row_sums``)."""
    stride_ids = np.argsort(strides.ravel(), kind="stable") // STRIDE_WORDS
    counts = np.bincount(strides.ravel(), minlength=NUM_TERMS)
    starts = group_bounds(counts)
    counts[_PADDING] = 0
    # Terms with the same frequency form a rectangular array of stride indices that can be summed in one call.
    terms_by_count = np.argsort(counts)
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(counts[terms_by_count], prepend=0)), NUM_TERMS]
    ):
        terms = terms_by_count[start:end]
        sums = _row_sums(
            vectors, stride_ids[starts[terms, None] + np.arange(counts[terms[0]])]
        )
        sums += totals.take(terms, axis=0)
        totals[terms] = sums


def _stride_rows(docs: DataFrame, is_sought: bool) -> DataFrame:
    """Return the packed ``strides`` (two bytes per term) and the number of ``passages`` of each text that has words."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for passages in (
            Passages(batch[0][rows].to_pylist())
            for batch in batches
            for rows in chunks(batch[0])
        ):
            counts = np.unique_counts(passages.owners).counts
            offsets = (group_bounds(counts + 1) * _STRIDE_BYTES).astype(np.int32)
            buffers = [
                None,
                pa.py_buffer(offsets),
                pa.py_buffer(passages.strides.astype("<u2").tobytes()),
            ]
            strides = pa.Array.from_buffers(pa.binary(), len(counts), buffers)
            yield pa.record_batch({"strides": strides, "passages": counts})

    tokenized = docs.select(decodable_text()).mapInArrow(
        tokenize, "strides binary, passages long"
    )
    return tokenized.withColumn("is_sought", lit(is_sought))


def _unpack_strides(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Decode a batch from ``_stride_rows`` into its strides and the source row index of each stride."""
    packed = batch["strides"].to_pylist()
    row_ids = group_ids(group_bounds([len(blob) // _STRIDE_BYTES for blob in packed]))
    return np.frombuffer(b"".join(packed), "<u2").reshape(-1, STRIDE_WORDS), row_ids


def _stride_frequencies(texts: DataFrame) -> np.ndarray:
    """Count the strides that contain each term. The padding index holds the total number of strides."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_TERMS, np.int64)
        for strides, _ in map(_unpack_strides, batches):
            counts += np.bincount(strides[strides != _PADDING], minlength=NUM_TERMS)
            counts[_PADDING] += len(strides)
        yield pa.record_batch(
            {"term": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = texts.select("strides").mapInArrow(
        count_terms, "term long, count long"
    )
    table = partial_counts.groupBy("term").sum("count").toArrow()
    return np.bincount(table[0].to_numpy(), table[1].to_numpy(), NUM_TERMS)


def _passage_scales(
    strides: np.ndarray, weights: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    """Return the weight of each pair of consecutive strides divided by the squared norm of its TF-IDF row."""
    terms = np.sort(np.hstack([strides[:-1], strides[1:]]).astype(np.int32))
    squared_idf = (idf**2).astype(np.float32).take(terms)
    # A term in both strides has frequency 2, so it contributes four times to the squared norm.
    cross_terms = np.einsum(
        "ij,ij->i", squared_idf[:, 1:], terms[:, 1:] == terms[:, :-1]
    )
    return (weights / (squared_idf.sum(axis=1) + 2 * cross_terms)).astype(np.float32)


def _sketched_gram(matrix: DataFrame, idf: np.ndarray, width: int) -> np.ndarray:
    """Multiply ``A'A`` by ``width`` random vectors.

    ``A`` has one TF-IDF row per passage, scaled so that its squared norm equals the passage weight.
    """
    sketch = idf[:, None] * np.random.default_rng(0).standard_normal((NUM_TERMS, width))
    # Quantized vectors are just as random, and their passage sums fit in 16 bits, which are faster to gather.
    # Round away from zero so that terms present in nearly every stride are not dropped.
    magnitudes = np.ceil(
        np.abs(sketch)
        / np.abs(sketch).max()
        * (np.iinfo(np.int16).max // PASSAGE_WORDS)
    )
    sketch = np.copysign(magnitudes, sketch).astype(np.int16)

    def accumulate(
        totals: np.ndarray,
        strides: np.ndarray,
        passages: np.ndarray,
        scales: np.ndarray,
    ) -> None:
        passages = passages * scales[:, None]
        vectors = np.empty((len(strides), passages.shape[1]), passages.dtype)
        vectors[0], vectors[-1] = passages[0], passages[-1]
        np.add(passages[:-1], passages[1:], out=vectors[1:-1])
        _add_by_term(totals, strides, vectors)

    return idf[:, None] * _sum_over_passages(matrix, idf, sketch, NUM_TERMS, accumulate)


def _projected_gram(
    matrix: DataFrame, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute ``A'A`` in the subspace spanned by ``basis``, which only requires projecting the passages."""

    def accumulate(
        totals: np.ndarray,
        strides: np.ndarray,
        passages: np.ndarray,
        scales: np.ndarray,
    ) -> None:
        passages *= np.sqrt(scales)[:, None]
        totals += passages.T @ passages

    return _sum_over_passages(
        matrix,
        idf,
        (idf[:, None] * basis).astype(np.float32, order="C"),
        basis.shape[1],
        accumulate,
    )


def _sum_over_passages(
    matrix: DataFrame,
    idf: np.ndarray,
    term_vectors: np.ndarray,
    n_rows: int,
    accumulate: Callable[..., None],
) -> np.ndarray:
    """Aggregate all passages into a matrix with ``n_rows`` rows and as many columns as ``term_vectors``.

    ``accumulate`` receives the running totals, a batch of strides, their passage vectors and their ``_passage_scales``.
    """
    term_vectors_bc = matrix.sparkSession.sparkContext.broadcast(term_vectors)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((n_rows, term_vectors_bc.value.shape[1]), np.float32)
        for batch in batches:
            all_strides, row_ids = _unpack_strides(batch)
            # Adjacent strides from different texts do not form a passage, so they get zero weight.
            weights = batch["weight"].to_numpy()[row_ids[1:]] * (
                row_ids[:-1] == row_ids[1:]
            )
            for start in range(0, len(weights), _STRIDES_PER_BATCH):
                strides = all_strides[start : start + _STRIDES_PER_BATCH + 1]
                vectors = _row_sums(term_vectors_bc.value, strides)
                scales = _passage_scales(
                    strides, weights[start : start + _STRIDES_PER_BATCH], idf
                )
                accumulate(totals, strides, vectors[:-1] + vectors[1:], scales)
        for column_idx, column in enumerate(totals.T):
            yield pa.record_batch(
                {"column": [column_idx], "values": [column.tobytes()]}
            )
        release_memory()

    def merge_sums(parts: pa.Table) -> pa.Table:
        return pa.table(
            {
                "column": parts["column"][:1],
                "values": [unpack(parts).sum(axis=0).astype("f").tobytes()],
            }
        )

    def unpack(table: pa.Table) -> np.ndarray:
        return (
            np.frombuffer(b"".join(table["values"].to_pylist()), np.float32)
            .reshape(-1, n_rows)
            .astype(np.float64)
        )

    schema = "column long, values binary"
    columns = (
        matrix.mapInArrow(sum_partition, schema)
        .groupBy("column")
        .applyInArrow(merge_sums, schema)
        .toArrow()
    )
    term_vectors_bc.destroy()
    return unpack(columns.sort_by("column")).T
