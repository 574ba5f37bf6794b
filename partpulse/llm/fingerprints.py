"""Compact document fingerprints using b-bit one-permutation MinHash over word shingles.

Each shingle is hashed once into a single bin, and each bin keeps its minimum hash (Li, Owen and Zhang, 2012). Empty
bins are densified by copying the first non-empty bin in their own probe sequence (Shrivastava, 2017). Only the lowest
bits are stored, and the similarity estimate is corrected for random collisions (Li and König, 2010).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bit_count,
    lit,
    lower,
    lpad,
    shiftrightunsigned,
    transform,
    when,
    zip_with,
)

from partpulse.llm.batches import annotate
from partpulse.llm.words import GOLDEN_GAMMA, SHINGLE_WORDS, Words, mix64

_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class Fingerprinter:
    """Compute fingerprints of ``bins * bits`` bits. Fingerprints are comparable only if their settings match."""

    bins: int = 256
    bits: int = 2
    shingle_words: int = SHINGLE_WORDS

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8)
            or self.bins <= 0
            or self.bins * self.bits % 64
        ):
            raise ValueError(
                "a bin must have 1, 2, 4 or 8 bits, and the bins must fill whole 64-bit words"
            )

    def fingerprint(self, docs: DataFrame) -> DataFrame:
        """Add a ``fingerprint`` column computed over the full text and packed into an array of longs.

        The fingerprint depends only on the words, not on case, whitespace, or other columns or rows. A text shorter
        than a shingle is treated as a single shingle, so null, empty and blank texts have the same fingerprint.
        """
        return annotate(
            docs,
            lambda texts: [self._packed(_densify(self._minima(texts)))],
            "fingerprint array<long>",
        )

    def likeness(self, first: Column | str, second: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two shingle sets from their fingerprints."""
        low_bit_mask = int(
            np.uint64(sum(1 << bit for bit in range(0, 64, self.bits))).astype(np.int64)
        )

        def count_mismatched_bins(left: Column, right: Column) -> Column:
            difference = left.bitwiseXOR(right)
            for step in range(self.bits.bit_length() - 1):
                difference = difference.bitwiseOR(
                    shiftrightunsigned(difference, 1 << step)
                )
            return bit_count(difference.bitwiseAND(lit(low_bit_mask).cast("long")))

        mismatches = aggregate(
            zip_with(first, second, count_mismatched_bins),
            lit(0),
            lambda acc, x: acc + x,
        )
        collision_prob = 0.5**self.bits
        estimate = (1 - mismatches / self.bins - collision_prob) / (1 - collision_prob)
        return when(estimate < 0, 0.0).otherwise(estimate)

    def _minima(self, texts: list[str]) -> np.ndarray:
        text_ids, hashes = Words.of(texts).shingles(self.shingle_words)
        bins = ((hashes >> np.uint64(32)) * np.uint64(self.bins)) >> np.uint64(32)
        min_hashes = np.full(len(texts) * self.bins, _EMPTY_BIN, np.uint64)
        np.minimum.at(
            min_hashes,
            text_ids * self.bins + bins.astype(np.int64),
            hashes & np.uint64(2**32 - 1),
        )
        return min_hashes.reshape(len(texts), self.bins)

    def _packed(self, min_hashes: np.ndarray) -> pa.Array:
        # Rehash per bin so that densified copies of the same minimum do not have correlated collisions.
        low_bits = mix64(
            min_hashes + np.arange(self.bins, dtype=np.uint64) * GOLDEN_GAMMA
        ) & np.uint64(2**self.bits - 1)
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        packed = np.bitwise_or.reduce(
            low_bits.reshape(-1, len(shifts)) << shifts, axis=1
        )
        return pa.FixedSizeListArray.from_arrays(
            packed.view(np.int64), self.bins // len(shifts)
        )


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    return lower(
        array_join(transform(fingerprint, lambda word: lpad(F.hex(word), 16, "0")), "")
    )


def _densify(min_hashes: np.ndarray) -> np.ndarray:
    """Fill the empty bins of each row. Every row must have at least one non-empty bin."""
    result = min_hashes.copy()
    rows, bins = np.nonzero(min_hashes == _EMPTY_BIN)
    for probes in _probe_orders(min_hashes.shape[1]):
        if not rows.size:
            break
        result[rows, bins] = probed_hashes = min_hashes[rows, probes[bins]]
        rows = rows[probed_hashes == _EMPTY_BIN]
        bins = bins[probed_hashes == _EMPTY_BIN]
    return result


@cache
def _probe_orders(bins: int) -> np.ndarray:
    """Return a matrix whose column ``b`` is the pseudorandom probe sequence over all bins for bin ``b``."""
    return np.argsort(
        mix64(np.arange(1, bins * bins + 1, dtype=np.uint64) * GOLDEN_GAMMA).reshape(
            bins, bins
        ),
        axis=0,
    )
