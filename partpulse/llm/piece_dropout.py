"""SentencePiece encoding with seeded BPE-dropout (Provilkov et al., 2020), and lossless decoding.

BPE keeps a priority queue of adjacent symbol pairs that form a piece and pops the highest-scoring pair first, leftmost
on ties. Dropout skips a popped pair based on a hash of the seed, document, position and piece. Segmentations
therefore vary, but are deterministic across repartitioning and task retries.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64

from partpulse.llm.batches import annotate, prepare_workers
from partpulse.llm.piece_model import NO_PIECE, PieceModel
from partpulse.llm.words import GOLDEN_GAMMA, group_bounds, mix64

DROPOUT = 0.1
# Length buckets for vectorised merging. Longer runs fall back to a heap.
_WIDTHS = (4, 8, 16, 64)
_MERGED_SYMBOL = -2


def encode(
    docs: DataFrame, model: PieceModel, dropout: float = DROPOUT, seed: int = 0
) -> DataFrame:
    """Add ``token_ids``, their count ``n_tokens``, and ``lossless``, true if decoding reproduces the text.

    Without dropout the ids match SentencePiece's, except that a literal U+2581 uses byte fallback so that it does
    not decode to a space. Use a new ``seed`` for each epoch. Null and empty texts have no tokens. Rows with the
    same ``doc_id`` (including null) and text get the same tokens. Texts are never truncated.
    """
    if not 0 <= dropout <= 1:
        raise ValueError(f"dropout must lie between 0 and 1, not {dropout}")
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def encode_batch(texts: list[str], keys: pa.Array) -> tuple:
        ids = _Segmentation(
            model_bc.value, texts, keys.to_numpy().view(np.uint64), dropout
        ).token_ids()
        return (
            ids,
            ids.value_lengths(),
            [a == b for a, b in zip(model_bc.value.decode(ids), texts, strict=True)],
        )

    key = xxhash64(lit(seed).cast("long"), col("doc_id").cast("long"))
    return annotate(
        docs, encode_batch, "token_ids array<int>, n_tokens long, lossless boolean", key
    )


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column, which is null where ``token_ids`` is null.

    Control pieces decode to empty strings. Null ids, out-of-vocabulary ids and invalid UTF-8 become U+FFFD.
    """
    prepare_workers(df.sparkSession)
    model_bc = df.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("string")
    def decode_batch(ids: pa.Array) -> pa.Array:
        return pa.array(model_bc.value.decode(ids), pa.string())

    return df.withColumn("text", decode_batch("token_ids"))


class _Segmentation:
    """BPE state for a batch of texts: a doubly linked list of symbols, split into runs that no piece can cross."""

    def __init__(
        self, model: PieceModel, texts: Sequence[str], keys: np.ndarray, dropout: float
    ) -> None:
        prefixed = [model.prefix + text if text else "" for text in texts]
        self.model = model
        self.codes = np.frombuffer("".join(prefixed).encode("utf-32-le"), "<u4")
        self.bounds = group_bounds([len(text) for text in prefixed])
        self.symbols = model.character_pieces.take(self.codes)
        size = len(self.codes)
        self.following = np.arange(1, size + 2)
        self.preceding = np.arange(-1, size)
        self.candidates, joinable = model.adjacent(self.codes)
        self.opens_run = np.ones(size + 1, bool)
        self.opens_run[1:size] = ~joinable
        self.opens_run[self.bounds] = True
        base_keys = np.repeat(
            keys - self.bounds[:-1].astype(np.uint64) * GOLDEN_GAMMA,
            np.diff(self.bounds),
        )
        self.position_keys = base_keys + np.arange(size, dtype=np.uint64) * GOLDEN_GAMMA
        self.skip_below = np.uint64(dropout * 2**53)

    def token_ids(self) -> pa.ListArray:
        """Apply merges until every queue is empty, then return the token ids of each text."""
        run_bounds = np.flatnonzero(self.opens_run)
        starts = run_bounds[:-1]
        lengths = np.diff(run_bounds)
        for prev_width, width in zip((1, *_WIDTHS), _WIDTHS, strict=False):
            in_bucket = (lengths > prev_width) & (lengths <= width)
            self._merge_side_by_side(starts[in_bucket], lengths[in_bucket], width)
        for run in np.flatnonzero(lengths > _WIDTHS[-1]):
            self._merge_with_heap(int(run_bounds[run]), int(run_bounds[run + 1]))
        return self._with_byte_fallback()

    def _is_kept(self, positions: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        return (
            mix64(self.position_keys[positions] ^ pieces.astype(np.uint64))
            >> np.uint64(11)
            >= self.skip_below
        )

    def _join(self, left: np.ndarray | int, pieces: np.ndarray | int) -> None:
        right = self.following[left]
        successor = self.following[right]
        self.symbols[left], self.symbols[right] = pieces, _MERGED_SYMBOL
        self.following[left], self.preceding[successor] = successor, left

    def _merge_side_by_side(
        self, starts: np.ndarray, lengths: np.ndarray, width: int
    ) -> None:
        """Apply merges vectorised across runs. ``queue[:, r]`` holds ``rank * width + offset`` per pair in run ``r``."""
        ranks = self.model.ranks * np.int32(width)
        sentinel = ranks[NO_PIECE]
        offsets = np.arange(width, dtype=np.int32)[:, None]
        entries = (
            ranks.take(self.candidates.take(starts + offsets, mode="clip")) + offsets
        )
        queue = np.where(offsets < lengths - 1, entries, sentinel)
        while (runs := np.flatnonzero((best := queue.min(axis=0)) < sentinel)).size:
            offset = best[runs] & (width - 1)
            queue[offset, runs] = sentinel
            left = starts[runs] + offset
            keep_mask = self._is_kept(left, self.candidates[left])
            runs, left = runs[keep_mask], left[keep_mask]
            queue[self.following[left] - starts[runs], runs] = sentinel
            self._join(left, self.candidates[left])
            for second in (left, self.following[left]):
                in_run = np.flatnonzero(~self.opens_run[second])
                run, second = runs[in_run], second[in_run]
                first = self.preceding[second]
                self.candidates[first] = pieces = self.model.merged(
                    self.symbols[first], self.symbols[second]
                )
                offset = first - starts[run]
                queue[offset, run] = ranks.take(pieces) + offset

    def _merge_with_heap(self, start: int, end: int) -> None:
        ranks, pairs = self.model.ranks, self.model.pairs
        candidates = enumerate(self.candidates[start : end - 1].tolist(), start)
        heap = sorted(
            (int(ranks[piece]), left, piece)
            for left, piece in candidates
            if piece != NO_PIECE
        )

        def lookup_merge(left: int) -> int:
            right = self.following[left]
            return (
                pairs.get((self.symbols[left], self.symbols[right]), NO_PIECE)
                if right < end
                else NO_PIECE
            )

        with np.errstate(over="ignore"):
            while heap:
                _, left, piece = heapq.heappop(heap)
                if lookup_merge(left) == piece and self._is_kept(left, np.int32(piece)):
                    self._join(left, piece)
                    for first in (int(self.preceding[left]), left):
                        if (
                            first >= start
                            and (new_piece := lookup_merge(first)) != NO_PIECE
                        ):
                            heapq.heappush(
                                heap, (int(ranks[new_piece]), first, new_piece)
                            )

    def _with_byte_fallback(self) -> pa.ListArray:
        """Return the remaining symbols as token ids, expanding out-of-vocabulary characters into UTF-8 byte pieces."""
        positions = np.flatnonzero(self.symbols != _MERGED_SYMBOL)
        symbols = self.symbols[positions]
        is_unknown = symbols == NO_PIECE
        codes = self.codes[positions[is_unknown]]
        counts = np.ones(len(symbols), np.int64)
        counts[is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], codes, side="right"
        )
        ids = np.repeat(symbols, counts)
        utf8_bytes = codes.tobytes().decode("utf-32-le").encode()
        ids[ids == NO_PIECE] = self.model.byte_pieces[
            np.frombuffer(utf8_bytes, np.uint8)
        ]
        offsets = group_bounds(counts)[np.searchsorted(positions, self.bounds)]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)
