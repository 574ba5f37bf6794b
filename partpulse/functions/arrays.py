"""Arithmetic on short array columns, such as a product's weekly series."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    expr,
    get,
    lit,
    shiftright,
    transform,
    when,
)


def array_sum(values: Column | str, data_type: str = "bigint") -> Column:
    """Sum a null-free array as the SQL type ``data_type``. An empty array sums to 0."""
    return aggregate(values, expr(f"cast(0 as {data_type})"), lambda acc, x: acc + x)


def array_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as its cumulative sums.

    Appending to an array copies it, so the result is built in a few passes, doubling the stride each time.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        def combine_at(x: Column, i: Column) -> Column:
            return when(i < stride, x).otherwise(combine(x, acc[i - stride]))

        return when(stride < F.size(acc), transform(acc, combine_at)).otherwise(acc)

    return aggregate(powers_of_two(), values, scan_step)


def powers_of_two() -> Column:
    """Return an ascending array of all powers of two that fit in an ``int``."""
    return expr(f"array{tuple(2**exponent for exponent in range(31))}")


def nulls_as_zeros(values: Column | str) -> Column:
    """Replace null array elements with 0."""
    return transform(values, lambda value: coalesce(value, lit(0)))


def twice_median(values: Column | str) -> Column:
    """Return twice the median of a non-empty sorted array, summing the middle two values to keep it an integer."""
    size = F.size(values)
    return get(values, shiftright(size - 1, 1)) + get(values, shiftright(size, 1))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it for every array element."""
    return transform(array(value), func)[0]
