from __future__ import annotations

import random
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from partpulse.llm.corpus import is_held_out, read_table
from partpulse.llm.language_id import LanguageModel, identify_languages
from partpulse.llm.queries import document_languages
from partpulse.llm.viterbi import viterbi_decode
from tests.llm.support import (
    SYLLABLES,
    collect_sorted,
    create_docs_with_ids,
    random_text,
    table,
)

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(2)
    rows = [
        (random_text(rng, 200, language), language)
        for language in SYLLABLES
        for _ in range(5)
    ]
    return LanguageModel.fit(
        table(
            spark,
            [*rows, (None, "xx"), ("1 2 3", "yy"), ("words", None)],
            LABELLED_SCHEMA,
        )
    )


@pytest.mark.parametrize("penalty", [1, 12, 400])
def test_viterbi_path_score_matches_reference_recurrence(penalty):
    bounds = np.cumsum([0, 0, 1, 63, 64, 0, 700, 5, 0])
    scores = (
        np.random.default_rng(penalty).integers(-9, 1, (3, bounds[-1])).astype(np.int32)
    )
    _, states, run_bounds = viterbi_decode(scores, bounds, penalty)
    path = np.repeat(states, np.diff(run_bounds))
    for start, end in pairwise(bounds):
        best = np.zeros(3)
        for step in range(start, end):
            best = np.maximum(best, best.max() - penalty) + scores[:, step]
        subpath = path[start:end]
        assert (
            scores[subpath, np.arange(start, end)].sum()
            - penalty * np.count_nonzero(np.diff(subpath))
            == best.max()
        )


def test_segments_multilingual_text_into_spans(spark, model):
    rng = random.Random(3)
    parts = [
        ("ka", random_text(rng, 30, "ka")),
        ("el", random_text(rng, 60, "el")),
        ("ru", "рало"),
        ("und", "你好"),
    ]
    text = "😀 " + ", ".join(part for _, part in parts)
    row = collect_sorted(
        identify_languages(
            create_docs_with_ids(spark, ["kaki", text]).coalesce(1), model
        )
    )[1]
    assert [
        (span.lang, text[span.start : span.end]) for span in row.lang_spans
    ] == parts
    letter_counts = [len(part.replace(" ", "")) for _, part in parts]
    assert (row.lang_pred, row.score) == (
        "el",
        pytest.approx(letter_counts[1] / sum(letter_counts)),
    )


def test_switch_penalty_controls_single_word_spans(spark, model):
    docs = create_docs_with_ids(
        spark, ["kakiku tatona nimori elor sukaki kutato nanimo"]
    )
    spans_by_penalty = [
        identify_languages(docs, model, penalty).first().lang_spans
        for penalty in (1, 200)
    ]
    assert [[span.lang for span in spans] for spans in spans_by_penalty] == [
        ["ka", "el", "ka"],
        ["ka"],
    ]


def test_texts_without_known_letters_score_zero(spark, model):
    rows = collect_sorted(
        identify_languages(
            create_docs_with_ids(spark, [None, "", "12 + 34 😀́", "你好"]), model
        )
    )
    assert model.languages == ["el", "ka", "ru"]
    assert [(row.lang_pred, row.score) for row in rows] == [("und", 0.0)] * 3 + [
        ("el", 0.0)
    ]


def test_model_fit_on_empty_data_predicts_undetermined(spark):
    row = identify_languages(
        create_docs_with_ids(spark, ["some words"]),
        LanguageModel.fit(table(spark, [], LABELLED_SCHEMA)),
    ).first()
    assert (row.lang_pred, row.score) == ("und", 0.0)


def test_fit_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        LanguageModel.fit(
            table(spark, [("word", language) for language in "abc"], LABELLED_SCHEMA),
            max_languages=2,
        )


def test_held_out_predictions_are_accurate_without_label_leakage(spark, sample, output):
    docs = read_table(spark, sample, "documents")
    masked_df = docs.withColumn(
        "lang", when(is_held_out(), "hidden").otherwise(col("lang"))
    )
    masked_df.write.parquet(f"{output}/documents.parquet")
    held_out_df = (
        document_languages(spark, output).filter("held_out").join(docs, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang_pred = lang))").first()[0] > 0.97
