"""Flat NumPy array representations of the characters, words and shingles in a batch of texts."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import regex

NON_SPACE = r"\S"
LETTER_OR_DIGIT = r"[\p{L}\p{M}\p{N}]"
SHINGLE_WORDS = 5

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_FINE_BITS = 10


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64 values, so every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=4)
def character_class(pattern: str) -> np.ndarray:
    """Build a boolean lookup table of the code points that match ``pattern``."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    table = np.zeros(len(all_chars), bool)
    for match in regex.finditer(f"{pattern}+", all_chars):
        table[match.start() : match.end()] = True
    return table


def group_bounds(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def group_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def group_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum integer values by group. Empty groups sum to 0."""
    return np.diff(group_bounds(values)[bounds])


@dataclass(frozen=True)
class Characters:
    """Code points of a batch of texts, with a newline before and after each. Text ``i`` starts at ``bounds[i]``."""

    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> Characters:
        """Concatenate ``texts`` into a single code point array."""
        codes = np.frombuffer("\n".join(["", *texts, ""]).encode("utf-32-le"), "<u4")
        return cls(codes, group_bounds([len(text) + 1 for text in texts]) + 1)


@dataclass(frozen=True)
class Words:
    """Word ``hashes`` (64-bit) and ``lengths`` for a batch of texts. The words of text ``i`` start at ``bounds[i]``."""

    hashes: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], pattern: str = NON_SPACE) -> Words:
        """Split case-folded ``texts`` into words, defined as maximal runs of characters matching ``pattern``."""
        characters = Characters.of([text.casefold() for text in texts])
        in_word = character_class(pattern).take(characters.codes)
        word_bounds = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts, ends = word_bounds[::2], word_bounds[1::2]
        terms = np.multiply.outer(
            *_power_tables(int(GOLDEN_GAMMA), len(in_word))
        ).ravel()[: len(in_word)]
        terms *= (characters.codes + np.uint32(1)) * in_word
        # Multiply by the modular inverse of each word's starting power to make its polynomial hash position-independent.
        coarse, fine = _power_tables(pow(int(GOLDEN_GAMMA), -1, 2**64), len(in_word))
        hashes = mix64(
            np.add.reduceat(terms, starts)
            * coarse[starts >> _FINE_BITS]
            * fine[starts & (len(fine) - 1)]
        )
        return cls(hashes, ends - starts, np.searchsorted(starts, characters.bounds))

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of each ``width``-word shingle. Shorter or empty texts yield one shingle."""
        counts = np.diff(self.bounds)
        padding = np.maximum(width - counts, 0)
        hashes = np.insert(self.hashes, np.repeat(self.bounds[1:], padding), 0)
        text_ids = group_ids(group_bounds(counts + padding))
        num_windows = len(hashes) - width + 1
        combined = np.zeros(num_windows, np.uint64)
        for offset in range(width):
            combined *= GOLDEN_GAMMA
            combined += hashes[offset : offset + num_windows]
        within_text = text_ids[:num_windows] == text_ids[width - 1 :]
        return text_ids[:num_windows][within_text], mix64(
            combined[within_text] + GOLDEN_GAMMA
        )


def _power_tables(base: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return two small tables whose flattened outer product holds the first ``count`` powers of ``base`` mod 2^64."""

    def compute_powers(factor: int, size: int) -> np.ndarray:
        return np.cumprod(np.insert(np.full(size - 1, factor, np.uint64), 0, 1))

    return compute_powers(
        pow(base, 2**_FINE_BITS, 2**64), (count >> _FINE_BITS) + 1
    ), compute_powers(base, 2**_FINE_BITS)
