"""Synthetic corpora and helpers for testing the corpus operators."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

SYLLABLES = {
    "ka": "ka ki ku ta to na ni mo ri su".split(),
    "el": "el or an ith dor wen las mir bel gal".split(),
    "ru": "ра ло ми ст ов ен ка пр да ны".split(),
}
# Inputs that every operator must handle: null, empty, whitespace-only, non-alphabetic, non-BMP and very long.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\n",
    "12 + 34",
    "😀 \U0010fffd\x00 é ▁ İß",
    "x" * 30_000,
    "ab cd\n" * 200_000,
]


def words(rng: random.Random, count: int, language: str = "ka") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def random_text(rng: random.Random, count: int, language: str = "ka") -> str:
    return " ".join(words(rng, count, language))


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words in ``text`` with new ones."""
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), num_replacements):
        tokens[index] = f"new{rng.randrange(10**9)}"
    return " ".join(tokens)


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with three partitions from ``rows``."""
    column_names = [column.split()[0] for column in schema.split(", ")]
    records = [dict(zip(column_names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records) if records else [], schema
    ).repartition(3)


def create_docs_with_ids(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, enumerate(texts))


def collect_sorted(df: DataFrame) -> list[Row]:
    return sorted(df.collect(), key=lambda row: row.doc_id)


def shingles(text: str | None, width: int = 5) -> list[tuple[str, ...]]:
    tokens = (text or "").casefold().split()
    return [
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width, 0) + 1)
    ]
