"""Brute-force reference implementations of the operators."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from tests.support import run_reference_sql


def weekly_sums(source: str) -> dict[tuple[str, str], dict[int, int | None]]:
    """Return each reportable pair's click total for every week that has fact rows."""
    sums = {}
    for mfr_name, part_number, week, clicks, *_ in run_reference_sql(
        source, "weekly_pair_clicks"
    ):
        sums.setdefault((mfr_name, part_number), {})[week] = clicks
    return sums


def regular_series(source: str, weeks: range) -> dict[tuple[str, str], list[int]]:
    """Return zero-filled click totals over ``weeks`` for pairs with fact rows in at least 13 of those weeks."""
    return {
        pair: [sums.get(week) or 0 for week in weeks]
        for pair, sums in weekly_sums(source).items()
        if sum(week in sums for week in weeks) >= 13
    }


def follow(
    links: Mapping[int, int | None], start: int
) -> tuple[int | None, int | None, int | None]:
    """Traverse ``links`` from ``start`` and return ``(terminal node, hop count, None)``.

    If the path enters a cycle, return ``(None, None, smallest key in the cycle)``.
    """
    path = [start]
    while (next_node := links[path[-1]]) in links:
        if next_node in path:
            return None, None, min(path[path.index(next_node) :])
        path.append(next_node)
    return path[-1], len(path) - 1, None


def capped_edit_distance(left_names: Sequence[str], right_names: Sequence[str]) -> int:
    """Sum the edit distances between corresponding names, capping each distance at 2."""
    total = 0
    for left, right in zip(left_names, right_names, strict=True):
        if left != right:
            mismatch = next(
                i for i in range(len(left) + 1) if left[i : i + 1] != right[i : i + 1]
            )
            total += (
                1
                if any(
                    left[mismatch + a :] == right[mismatch + b :]
                    for a, b in ((1, 1), (1, 0), (0, 1))
                )
                else 2
            )
    return total


def find_change_points(
    values: Sequence[int], min_length: int, min_gain: Fraction
) -> list[int]:
    """Return the change point indices of ``values`` using recursive binary segmentation."""

    def sse(start: int, end: int) -> Fraction:
        return sum(value**2 for value in values[start:end]) - Fraction(
            sum(values[start:end]) ** 2, end - start
        )

    def split(start: int, end: int) -> list[int]:
        candidates = range(start + min_length, end - min_length + 1)
        best_sse, best_split = min(
            ((sse(start, i) + sse(i, end), i) for i in candidates),
            default=(math.inf, 0),
        )
        if sse(start, end) - best_sse > min_gain * sse(0, len(values)):
            return [*split(start, best_split), best_split, *split(best_split, end)]
        return []

    return split(0, len(values))


def poisson_upper_tail(count: int, mean: float) -> float:
    """Compute P(X >= count) for a Poisson distribution by direct summation."""
    if count <= 0:
        return 1.0
    upper_bound = int(max(count, mean) + 20 * math.sqrt(mean) + 50)
    return math.fsum(
        math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
        for k in range(count, upper_bound)
    )
