"""Fuzzy join on strings within edit distance 1, without comparing all pairs.

Two strings within one edit become equal after deleting at most one character from each. Every row is
therefore indexed by the hashes of its deletion variants, and only rows that share a hash are compared. The number
of distinct strings per hash is bounded by their length and alphabet, not by the size of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    concat,
    element_at,
    explode,
    expr,
    lit,
    reverse,
    substr,
    transform,
    when,
    xxhash64,
)

from partpulse.functions.arrays import let, powers_of_two, array_scan
from partpulse.functions.columns import with_columns_computed_once


def join_within_one_edit(
    probes: DataFrame, entries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each probe to every entry whose total edit distance across the non-null ``keys`` is 0 or 1.

    Both sides must be unique on ``keys``. The result has the probe's keys, the other
    columns of both sides, and the ``distance``.
    """
    row_hash = xxhash64(*keys)
    variant_matches = _build_deletion_index(probes, keys, "probe_hash").join(
        _build_deletion_index(entries, keys, "entry_hash"), "variant"
    )
    entry_aliases = {key: f"entry_{key}" for key in keys}
    # Join the strings back only now, so that a long one is not shuffled once per character.
    candidates = (
        variant_matches.select("probe_hash", "entry_hash")
        .distinct()
        .join(probes.withColumn("probe_hash", row_hash), "probe_hash")
        .join(
            entries.withColumn("entry_hash", row_hash).withColumnsRenamed(
                entry_aliases
            ),
            "entry_hash",
        )
    )
    distance = sum(
        _bounded_edit_distance(col(key), col(alias))
        for key, alias in entry_aliases.items()
    )
    matches = candidates.withColumn("distance", distance).filter("distance <= 1")
    return matches.drop("probe_hash", "entry_hash", *entry_aliases.values())


def _build_deletion_index(
    df: DataFrame, keys: Sequence[str], hash_col: str
) -> DataFrame:
    hashed = with_columns_computed_once(
        df,
        row_hash=xxhash64(*keys),
        **{f"{key}_hashes": _deletion_hashes(key) for key in keys},
    )

    def hash_variants(edited_key: str) -> Column:
        def hash_row(variant: Column) -> Column:
            return xxhash64(
                *(
                    variant if key == edited_key else element_at(f"{key}_hashes", -1)
                    for key in keys
                )
            )

        return transform(f"{edited_key}_hashes", hash_row)

    variants = array_distinct(concat(*map(hash_variants, keys)))
    # Hint a sort-merge join: Spark estimates the exploded rows by their input size and would broadcast them.
    return hashed.select(
        col("row_hash").alias(hash_col), explode(variants).alias("variant")
    ).hint("merge")


def _deletion_hashes(column: str) -> Column:
    """Return the hash of each single-character deletion of a string, followed by the hash of the full string.

    A hash is the XOR of one term per character and position. Advancing the deleted position by one changes
    one term, so a single scan produces all hashes.
    """
    characters = f"filter(split({column}, ''), letter -> letter != '')"
    term = "if(at < size(letters), xxhash64(letters[at], at - 1), 0L)"
    initial_hash = f"aggregate(transform(letters, (letter, at) -> if(at > 0, {term}, 0L)), 0L, (sum, x) -> sum ^ x)"
    delta = f"if(at = 0, {initial_hash}, {term} ^ xxhash64(letters[at - 1], at - 1))"
    deltas = f"transform(array({characters}), letters -> transform(sequence(0, size(letters)), at -> {delta}))[0]"
    return array_scan(
        expr(deltas), lambda current, previous: current.bitwiseXOR(previous)
    )


def _bounded_edit_distance(left: Column, right: Column) -> Column:
    """Return the edit distance if it is at most 1, otherwise null.

    Spark's ``levenshtein`` takes quadratic time even with a threshold. A single edit must be at the first mismatch,
    which is found by binary search.
    """

    def extend_prefix(length: Column, step: Column) -> Column:
        is_equal = (length + step <= F.length(left)) & (
            F.left(left, length + step) == F.left(right, length + step)
        )
        return when(is_equal, length + step).otherwise(length)

    def get_suffix(text: Column, other: Column, length: Column) -> Column:
        return substr(
            text, length + 1 + (F.length(text) >= F.length(other)).cast("int")
        )

    prefix_len = aggregate(reverse(powers_of_two()), lit(0), extend_prefix)
    suffixes_match = let(
        prefix_len,
        lambda length: get_suffix(left, right, length)
        == get_suffix(right, left, length),
    )
    return when(left == right, 0).when(suffixes_match, 1)
