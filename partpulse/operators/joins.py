"""Joins on nullable or skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from partpulse.session import get_shuffle_partitions

# Bloom filter size in 64-bit words. The false positive rate is about 1% at 20 million keys
# and 10% at 50 million.
BLOOM_FILTER_WORDS = 2**22
_BITS_PER_KEY = 3
# With these limits, an unsalted key has at most this many rows, or at most a ten-thousandth of all rows.
ROWS_PER_SALT = 250
MAX_SALTED_KEYS = 10_000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Inner or left join with null-safe equality. The result keeps only the ``keys`` columns of ``left``."""
    right_aliases = {key: f"other_{key}" for key in keys}
    condition = expr(
        " and ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def narrow_to(
    df: DataFrame, keys_df: DataFrame, words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Prefilter ``df``, without shuffling it, to rows that may match ``keys_df`` on all of the latter's columns.

    ``keys_df``, whatever its size, is aggregated into a blocked Bloom filter of at most ``words`` words, which is
    broadcast and applied during the scan. Matching is null-safe. An exact join must follow to drop false positives.
    """
    key_columns = [
        col(name).cast(df.schema[name].dataType.simpleString())
        for name in keys_df.columns
    ]
    word_index, mask = _bloom_filter_position(key_columns, words)
    bloom_filter = keys_df.groupBy(word_index.alias("filter_word")).agg(
        bit_or(mask).alias("filter_bits")
    )
    might_contain = (word_index == bloom_filter["filter_word"]) & (
        bloom_filter["filter_bits"].bitwiseAND(mask) == mask
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")


def _bloom_filter_position(
    key_columns: Sequence[Column], words: int
) -> tuple[Column, Column]:
    """Return a key's word index in the Bloom filter and its bitmask within that word."""
    key_hash = xxhash64(*key_columns)
    mask = lit(0).cast("long")
    for index in range(_BITS_PER_KEY):
        bit = shiftrightunsigned(key_hash, 58 - 6 * index).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(call_function("shiftleft", lit(1).cast("long"), bit))
    return pmod(key_hash, lit(words)), mask


def compute_key_salts(
    counts: DataFrame, key: str, count_col: str = "count"
) -> DataFrame:
    """Return the hot keys in ``counts`` and the number of ``salts`` for each, for use in ``salted_join``."""
    hot_keys = (
        counts.filter(col(count_col) > ROWS_PER_SALT)
        .orderBy(desc(count_col), key)
        .limit(MAX_SALTED_KEYS)
    )
    num_salts = least(
        ceil(col(count_col) / ROWS_PER_SALT),
        lit(get_shuffle_partitions(counts.sparkSession)),
    )
    return hot_keys.select(key, num_salts.cast("int").alias("salts"))


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, salts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Inner or left join on ``key``, salting hot keys to spread their rows in ``df`` over many tasks.

    ``salts`` comes from ``compute_key_salts``, which bounds its size. Rows are salted by a hash of all their columns,
    and only the ``lookup`` rows of hot keys are replicated.
    """
    num_salts = coalesce("salts", lit(1))
    salted = df.join(broadcast(salts), key, "left").withColumn(
        "salt", pmod(F.hash(*df.columns), num_salts)
    )
    replicated = lookup.join(broadcast(salts), key, "left").withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted.drop("salts")
        .join(replicated.drop("salts"), [key, "salt"], how)
        .drop("salt")
    )
