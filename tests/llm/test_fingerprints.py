from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import array_repeat, lit

from partpulse import cli
from partpulse.llm.__main__ import COMMANDS
from partpulse.llm.fingerprints import Fingerprinter, as_hex
from tests.llm.support import (
    replace_random_words,
    collect_sorted,
    create_docs_with_ids,
    random_text,
    shingles,
)


def jaccard(first: str, second: str) -> float:
    first_shingles = set(shingles(first))
    second_shingles = set(shingles(second))
    return len(first_shingles & second_shingles) / len(first_shingles | second_shingles)


@pytest.mark.parametrize("bits", [1, 2, 8])
@pytest.mark.parametrize("length", [20, 2000])
def test_jaccard_estimate_is_unbiased_with_and_without_empty_bins(spark, bits, length):
    rng = random.Random(length)
    fingerprinter = Fingerprinter(bits=bits)
    texts = [random_text(rng, length) for _ in range(150)]
    variants = [
        replace_random_words(rng, text, rng.randint(1, length // 10)) for text in texts
    ]
    left_df, right_df = (
        fingerprinter.fingerprint(create_docs_with_ids(spark, corpus)).drop("text")
        for corpus in (texts, variants)
    )
    joined_df = left_df.join(
        right_df.withColumnRenamed("fingerprint", "other"), "doc_id"
    )
    rows = collect_sorted(
        joined_df.select(
            "doc_id", fingerprinter.likeness("fingerprint", "other").alias("likeness")
        )
    )
    errors = np.array([row.likeness for row in rows]) - list(
        map(jaccard, texts, variants)
    )
    assert abs(errors.mean()) < 0.02 and errors.std() < 0.07


def test_fingerprints_ignore_case_and_whitespace(spark):
    fingerprinter = Fingerprinter()
    docs = fingerprinter.fingerprint(
        create_docs_with_ids(
            spark, [None, "", " \n", "One  two", "one\ntwo", "two one"]
        )
    )
    self_similarity = fingerprinter.likeness("fingerprint", "fingerprint")
    rows = collect_sorted(
        docs.select(
            "doc_id",
            as_hex("fingerprint").alias("digits"),
            self_similarity.alias("likeness"),
        )
    )
    hex_fingerprints = [row.digits for row in rows]
    assert [hex_fingerprints.index(value) for value in hex_fingerprints] == [
        0,
        0,
        0,
        3,
        3,
        5,
    ]
    assert {(len(row.digits), row.likeness) for row in rows} == {(128, 1.0)}


def test_below_chance_similarity_is_clamped_to_zero(spark):
    zeros, ones = (array_repeat(lit(word).cast("long"), 8) for word in (0, -1))
    assert spark.range(1).select(Fingerprinter().likeness(zeros, ones)).first()[0] == 0


def test_bins_must_fill_whole_64_bit_words():
    with pytest.raises(ValueError, match="whole 64-bit words"):
        Fingerprinter(bins=10)


def test_cli_saves_fingerprints_from_catalog_table(spark, output, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    create_docs_with_ids(spark, ["one", "One", "two"]).createOrReplaceGlobalTempView(
        "documents"
    )
    cli.main(
        ["document_fingerprints", "--source", "catalog:global_temp", "--save", output],
        COMMANDS,
    )
    assert spark.read.parquet(output).select("fingerprint").distinct().count() == 2
