"""Hash-based matching of word n-grams at any position in a text."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator

import numpy as np

from partpulse.llm.words import GOLDEN_GAMMA, Words, group_ids


class NgramIndex:
    """A hash index of n-grams from ``words``, specified per text as (width, start word offsets) pairs."""

    def __init__(
        self, words: Words, ngram_specs: Iterable[Iterable[tuple[int, range]]]
    ) -> None:
        starts: dict[int, list[int]] = defaultdict(list)
        for text_start, text_specs in zip(
            words.bounds[:-1].tolist(), ngram_specs, strict=True
        ):
            for width, offsets in text_specs:
                starts[width].extend(text_start + offset for offset in offsets)
        self.widths = {width for width, width_starts in starts.items() if width_starts}
        hashes = np.zeros(0, np.uint64)
        positions = np.zeros(0, np.int64)
        for width, all_hashes in _ngram_hashes(words, self.widths):
            hashes = np.append(hashes, all_hashes[starts[width]])
            positions = np.append(positions, starts[width])
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        positions = positions[order]
        text_ids = group_ids(words.bounds)[positions]
        # Deduplicate n-grams per text; otherwise two repetitive texts would produce a quadratic number of matches.
        is_first = np.ones(len(hashes), bool)
        is_first[1:] = (hashes[1:] != hashes[:-1]) | (text_ids[1:] != text_ids[:-1])
        self.hashes = hashes[is_first]
        self.sources = np.column_stack([text_ids, positions - words.bounds[text_ids]])[
            is_first
        ]
        # Prefilter on the leading hash bits to reject most n-grams without a binary search.
        prefix_bits = max(len(self.hashes).bit_length() + 4, 19)
        self.shift = np.uint64(64 - prefix_bits)
        self.is_used = np.zeros(2**prefix_bits, bool)
        self.is_used[self.hashes >> self.shift] = True

    def matches(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Yield (query text id, indexed text id, word offset of the indexed text in the query) per n-gram match."""
        for width, hashes in _ngram_hashes(words, self.widths):
            positions = np.flatnonzero(
                self.is_used.take((hashes >> self.shift).view(np.int64))
            )
            lows, highs = (
                np.searchsorted(self.hashes, hashes[positions], side)
                for side in ("left", "right")
            )
            text_ids = np.searchsorted(words.bounds, positions, "right") - 1
            is_hit = (lows < highs) & (positions + width <= words.bounds[text_ids + 1])
            hits = np.column_stack(
                [text_ids, positions - words.bounds[text_ids], lows, highs]
            )[is_hit]
            for text_id, start, low, high in hits.tolist():
                yield from (
                    (text_id, source_id, start - offset)
                    for source_id, offset in self.sources[low:high].tolist()
                )


def _ngram_hashes(
    words: Words, widths: Collection[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each width with the hashes of all n-grams of that width, including those that cross text boundaries."""
    hashes = np.zeros(len(words.hashes) + 1, np.uint64)
    for width in range(1, max(widths, default=0) + 1):
        hashes = hashes[:-1] * GOLDEN_GAMMA
        hashes += words.hashes[width - 1 :]
        if width in widths:
            yield width, hashes
