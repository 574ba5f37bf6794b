from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from partpulse.llm.latent_space import LatentSpace, Passages
from partpulse.llm.piece_dropout import decode
from partpulse.llm.piece_model import PieceModel
from partpulse.sinks.scratch import written
from tests.llm.support import replace_random_words, random_text, table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
# Input column names that could conflict with those the operators add or use.
CONFLICTING_COLUMNS = [
    "score",
    "lang_pred",
    "removed_lines",
    "document",
    "given",
    "leaks",
    "contaminated",
    "a.b c",
]


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    """Write a synthetic corpus whose ``source`` column labels each document's expected outcome."""
    rng = random.Random(16)
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    clean_texts = [random_text(rng, 300) for _ in range(6)]
    paragraph = random_text(rng, 60)
    benchmark_text = random_text(rng, 30)
    rows = [(i, text, "ka", "clean") for i, text in enumerate(clean_texts)]
    rows += [
        (None, random_text(rng, 80, "el"), "el", "clean"),
        (5, random_text(rng, 50_000), None, None),
        (6, f"{random_text(rng, 40)}\n{paragraph}", "ka", "clean"),
        *(
            (10 + i, text, "ka", "no language")
            for i, text in enumerate([None, "", "1 + 2", "你好"])
        ),
        (20, f"{paragraph}\n{random_text(rng, 40)}", "ka", "shortened"),
        (21, clean_texts[0], "ka", "copy"),
        (30, replace_random_words(rng, clean_texts[1], 2), "ka", "near copy"),
        *[(31, random_text(rng, 8), "ka", "repeated")] * 2,
        (
            40,
            f"{random_text(rng, 90)} {benchmark_text} {random_text(rng, 90)}",
            "ka",
            "leak",
        ),
    ]
    docs = table(spark, rows, DOCUMENTS_SCHEMA).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("given"))).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    table(
        spark, [(1, benchmark_text), (None, None)], "item_id long, text string"
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return corpus_dir


def test_each_stage_drops_expected_documents_and_preserves_columns(spark, source):
    docs = spark.read.parquet(f"{source}/documents.parquet")
    expected = [["no language"] * 4, ["copy"], ["near copy", "repeated"], ["leak"]]
    for (_, stage), dropped in zip(corpus_pipeline.STAGES, expected, strict=False):
        filtered_df = written(stage(spark, docs, source))
        assert filtered_df.dtypes == docs.dtypes
        assert (
            sorted(
                row.source
                for row in docs.select("source")
                .exceptAll(filtered_df.select("source"))
                .collect()
            )
            == dropped
        )
        docs = filtered_df
    rows = docs.collect()
    assert all(
        row.n_chars == len(row.text) and row[name] == "given"
        for row in rows
        for name in CONFLICTING_COLUMNS
    )
    assert [row.text.count("\n") for row in rows if row.source == "shortened"] == [0]


def test_pipeline_output_decodes_to_clean_documents(spark, source):
    docs = spark.read.parquet(f"{source}/documents.parquet")
    decoded_df = decode(corpus_pipeline.run(spark, source), PieceModel())
    actual, expected = (
        set(df.filter("source = 'clean'").select("doc_id", "text").collect())
        for df in (decoded_df, docs)
    )
    assert actual == expected and decoded_df.count() == len(expected) + 3


def test_language_filter_drops_only_texts_without_letters_when_no_language_is_known(
    spark, source
):
    docs = table(
        spark,
        [
            (1, "some words", None, None),
            (2, "1 + 2", None, None),
            (3, None, "ka", None),
        ],
        DOCUMENTS_SCHEMA,
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.keep_identified_languages(
            spark, docs, source
        ).collect()
    ] == [1]


def test_decontamination_latent_space_covers_every_document(spark, source, monkeypatch):
    rng = random.Random(24)
    original_fit = LatentSpace.fit
    fitted_spaces = []
    monkeypatch.setattr(
        LatentSpace,
        "fit",
        lambda *args: fitted_spaces.append(original_fit(*args)) or fitted_spaces[-1],
    )
    rare_texts = [random_text(rng, 32, "el") for _ in range(12)]
    docs = table(spark, enumerate([*["again " * 320_000] * 3, *rare_texts]))
    assert corpus_pipeline.drop_benchmark_leaks(spark, docs, source).count() == 15
    rare_terms = np.setdiff1d(Passages(rare_texts).strides, Passages(["again"]).strides)
    assert np.linalg.norm(fitted_spaces[0].term_vectors[rare_terms], axis=1).min() > 1


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, source, name):
    empty_df = spark.read.parquet(f"{source}/documents.parquet").filter("doc_id < 0")
    assert dict(corpus_pipeline.STAGES)[name](spark, empty_df, source).isEmpty()
