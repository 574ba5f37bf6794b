"""Change point detection by binary segmentation of integer series into constant-mean segments.

The search is recursive, which Spark's array functions cannot express. It is vectorized in NumPy over a whole Arrow
batch of series and uses only integer arithmetic, so that ties and thresholds are evaluated exactly.
"""

from __future__ import annotations

import math
import sys
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Serialize this module with each task, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def steady_segments(
    values: Column | str, min_length: int, min_gain: Fraction
) -> Column:
    """Return each segment's zero-based ``start`` and ``length``. ``values`` holds equal-length arrays without nulls.

    A segment is split where that reduces its squared error most, leaving at least ``min_length`` values on each side.
    Ties go to the earliest position. The reduction must exceed ``min_gain`` times the whole series' error.
    """

    @arrow_udf("array<struct<start: int, length: int>>")
    def segments(batch: pa.Array) -> pa.Array:
        bounds = segment_bounds(
            batch.flatten().to_numpy().reshape(len(batch), -1), min_length, min_gain
        )
        starts = np.nonzero(bounds[:, :-1])[1]
        ends = np.nonzero(bounds[:, 1:])[1] + 1
        fields = [pa.array(starts, pa.int32()), pa.array(ends - starts, pa.int32())]
        offsets = pa.array(np.r_[0, np.cumsum(bounds.sum(axis=1) - 1)], pa.int32())
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, ["start", "length"])
        )

    return segments(values)


def segment_bounds(
    series: np.ndarray, min_length: int, min_gain: Fraction
) -> np.ndarray:
    """Return a boolean mask of the segment boundaries at positions ``0..length`` for each row of ``series``."""
    num_rows, length = series.shape
    # Cross-multiplied gains fit in int64 up to this magnitude; larger values use Python's arbitrary-precision integers.
    limit = math.isqrt(2**63 // (length**7 * min_gain.denominator // 16 + 1))
    fits_int64 = np.abs(series).max(axis=1) < limit
    bounds = np.empty((num_rows, length + 1), dtype=bool)
    bounds[fits_int64] = _binary_segmentation(series[fits_int64], min_length, min_gain)
    bounds[~fits_int64] = _binary_segmentation(
        series[~fits_int64].astype(object), min_length, min_gain
    )
    return bounds


def _binary_segmentation(
    series: np.ndarray, min_length: int, min_gain: Fraction
) -> np.ndarray:
    num_rows, length = series.shape
    prefix_sums = np.cumsum(np.insert(series, 0, 0, axis=1), axis=1)
    scaled_error = length * (series * series).sum(axis=1) - prefix_sums[:, -1] ** 2
    bounds = np.zeros((num_rows, length + 1), dtype=bool)
    bounds[:, [0, length]] = True
    row = np.arange(num_rows)
    start = np.zeros(num_rows, dtype=int)
    end = np.full(num_rows, length)
    while len(row):
        split, gain, divisor = _find_best_splits(
            prefix_sums[row], start, end, min_length
        )
        accepted = (
            gain * length * min_gain.denominator
            > min_gain.numerator * scaled_error[row] * divisor
        )
        row = row[accepted]
        start = start[accepted]
        split = split[accepted]
        end = end[accepted]
        bounds[row, split] = True
        row = np.r_[row, row]
        start = np.r_[start, split]
        end = np.r_[split, end]
    return bounds


def _find_best_splits(
    prefix_sums: np.ndarray, start: np.ndarray, end: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's best split and its error reduction as numerator and divisor; 0 if no split reduces it."""
    segment = np.arange(len(prefix_sums))
    start_sum = prefix_sums[segment, start]
    end_sum = prefix_sums[segment, end]
    best_split = start.copy()
    best_gain = np.zeros_like(start_sum)
    best_divisor = np.ones_like(start)
    for split in range(min_length, prefix_sums.shape[1] - min_length):
        left_len, right_len = split - start, end - split
        gain = (
            right_len * (prefix_sums[:, split] - start_sum)
            - left_len * (end_sum - prefix_sums[:, split])
        ) ** 2
        divisor = left_len * right_len * (left_len + right_len)
        improved = (
            (left_len >= min_length)
            & (right_len >= min_length)
            & (gain * best_divisor > best_gain * divisor)
        )
        best_split[improved], best_gain[improved], best_divisor[improved] = (
            split,
            gain[improved],
            divisor[improved],
        )
    return best_split, best_gain, best_divisor
