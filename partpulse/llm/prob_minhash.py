"""Weighted shingles with probability Jaccard similarity (Moulton and Jiang, 2018) and ProbMinHash signatures.

A shingle that occurs ``n`` times has weight ``1 + ln n``, so repetition counts without dominating the text.
For texts with no repeated shingles, the measure reduces to standard Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np

from partpulse.llm.words import GOLDEN_GAMMA, Words, mix64, group_ids

_HALF_BITS = np.uint64(32)
_LOW_HALF = np.uint64(2**32 - 1)


class WeightedShingles:
    """Sorted, distinct shingle ``hashes`` for each text in a batch, with ``weights`` that sum to 1 per text."""

    def __init__(self, texts: Sequence[str], width: int) -> None:
        text_ids, hashes = Words.of(texts).shingles(width)
        bounds = np.searchsorted(text_ids, np.arange(len(texts) + 1))
        for start, end in pairwise(bounds):
            hashes[start:end].sort()
        is_first = np.concatenate([[True], hashes[1:] != hashes[:-1]])
        is_first[bounds[:-1]] = True
        first_indices = np.flatnonzero(is_first)
        self.hashes = hashes[first_indices]
        self.bounds = np.searchsorted(first_indices, bounds)
        weights = 1 + np.log(np.diff(first_indices, append=len(hashes)))
        self.weights = weights / np.repeat(
            np.add.reduceat(weights, self.bounds[:-1]), np.diff(self.bounds)
        )

    def signatures(self, num_registers: int) -> np.ndarray:
        """Compute a ProbMinHash signature of 16-bit registers for each text (Ertl, 2020).

        Two texts match in a register with probability equal to their similarity. Each shingle seeds a Poisson process
        with its weight as the rate. Arrivals are assigned to random registers, and each register keeps the earliest.
        A process stops once its time exceeds that of every register of its text, which for a long text happens after
        the first arrival.
        """
        hashes = self.hashes
        rates = self.weights
        text_ids = group_ids(self.bounds)
        min_times = np.full((len(self.bounds) - 1) * num_registers, np.inf)
        register_values = np.zeros(len(min_times), np.uint64)
        elapsed, num_draws = np.zeros(len(hashes)), 0
        while len(hashes):
            draw_indices = np.arange(
                num_draws, num_draws + 1 + num_draws // 2, dtype=np.uint64
            )
            draws = mix64(hashes + (draw_indices * GOLDEN_GAMMA)[:, None])
            arrivals = elapsed - np.cumsum(
                np.log(((draws >> _HALF_BITS) + 0.5) / 2**32), axis=0
            )
            times = arrivals / rates
            slots = text_ids * num_registers + (
                (draws & _LOW_HALF) * np.uint64(num_registers) >> _HALF_BITS
            ).view(np.int64)
            np.minimum.at(min_times, slots.ravel(), times.ravel())
            min_indices = np.flatnonzero(times == min_times.take(slots))
            register_values[slots.take(min_indices)] = draws.take(min_indices)
            active = np.flatnonzero(
                times[-1]
                < min_times.reshape(-1, num_registers).max(axis=1).take(text_ids)
            )
            hashes = hashes[active]
            rates = rates[active]
            text_ids = text_ids[active]
            elapsed = arrivals[-1, active]
            num_draws += len(draw_indices)
        return mix64(register_values).astype("<u2").reshape(-1, num_registers)

    def similarity(self, left_id: int, right_id: int) -> float:
        """Return two texts' exact similarity: the sum over shared ``i`` of ``1 / sum_j max(x_j / x_i, y_j / y_i)``."""
        left, right = (
            slice(self.bounds[text_id], self.bounds[text_id + 1])
            for text_id in (left_id, right_id)
        )
        positions = np.searchsorted(self.hashes[right], self.hashes[left])
        is_shared = self.hashes[right].take(positions, mode="clip") == self.hashes[left]
        x = self.weights[left][is_shared]
        y = self.weights[right][positions[is_shared]]
        # Once sorted by x / y, the maximum is the second term up to shingle i and the first term after it.
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        return float(
            np.sum(1 / ((1 - np.cumsum(x)) / x + (1 - y.sum() + np.cumsum(y)) / y))
        )

    def ceilings(self, text_id: int) -> np.ndarray:
        """Return an upper bound on the similarity of ``text_id`` to each text, treating all shared shingles as one."""
        query = slice(self.bounds[text_id], self.bounds[text_id + 1])
        query_weights = np.zeros(len(self.hashes))
        query_weights[self._numbers[query]] = self.weights[query]
        matched = query_weights.take(self._numbers)
        x, y = (
            np.add.reduceat(weights, self.bounds[:-1])
            for weights in (matched, self.weights * (matched > 0))
        )
        return np.divide(x * y, x + y - x * y, out=np.zeros(len(x)), where=x > 0)

    @cached_property
    def _numbers(self) -> np.ndarray:
        return np.unique(self.hashes, return_inverse=True)[1]
