"""Contract tests for all operators: nulls, edge-case texts, duplicate rows, column name collisions and empty input."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import expr, lit, make_valid_utf8

from partpulse.llm.decontamination import Decontaminator
from partpulse.llm.fingerprints import Fingerprinter
from partpulse.llm.language_id import LanguageModel, identify_languages
from partpulse.llm.line_dedup import remove_repeated_lines
from partpulse.llm.line_quality import QualityModel, score_quality
from partpulse.llm.near_duplicates import NearDuplicates
from partpulse.llm.personal_data import find_personal_data
from partpulse.llm.piece_dropout import encode
from partpulse.llm.piece_model import PieceModel
from partpulse.llm.token_counts import PieceAutomaton, count_tokens
from tests.llm.support import EDGE_CASE_TEXTS, table

# Names that operators use for intermediate columns, plus one that needs quoting.
EXTRA_COLUMNS = [
    "document",
    "Record",
    "result",
    "found",
    "given",
    "count",
    "salt",
    "lines",
    "signature",
    "a.b c",
]


def quality(docs):
    labels_df = docs.selectExpr("doc_id", "doc_id % 2 as quality")
    return score_quality(docs, QualityModel.fit(docs, labels_df, max_lines=500))


def leaks(docs):
    benchmark = table(
        docs.sparkSession,
        [(1, "one two three four five six seven eight")],
        "item_id long, text string",
    )
    return Decontaminator().find_leaks(docs, benchmark)


# Each operator is keyed by one of the columns it adds.
OPERATORS = {
    "token_ids": lambda docs: encode(docs, PieceModel()).filter("lossless"),
    "lang_pred": lambda docs: identify_languages(docs, LanguageModel.fit(docs)),
    "n_tokens": lambda docs: count_tokens(
        docs, PieceAutomaton.from_word_pieces(["ab", "x", "##x"])
    ),
    "pii_spans": find_personal_data,
    "removed_lines": remove_repeated_lines,
    "is_first": NearDuplicates().classes,
    "score": quality,
    "leaks": leaks,
    "fingerprint": Fingerprinter().fingerprint,
}


def create_documents(spark, rows, conflicting_column):
    extra_columns = {
        name: lit("given") for name in [*EXTRA_COLUMNS, conflicting_column]
    }
    # Deliberately append an invalid UTF-8 byte to the "tie" row's text.
    text = expr("if(text = 'tie', text || cast(x'ff' as string), text)")
    return table(spark, rows, "doc_id long, text string, lang string").withColumns(
        {"text": text, **extra_columns}
    )


@pytest.mark.parametrize("added", OPERATORS)
def test_populates_output_for_every_row_and_preserves_other_columns(spark, added):
    rows = [(doc_id, text, "en") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, "no id", None),
        (None, None, None),
        (50, "twice", "en"),
        (50, "twice", "en"),
        (50, "tie", "de"),
    ]
    result_df = OPERATORS[added](create_documents(spark, rows, added))
    actual = result_df.withColumn("text", make_valid_utf8("text")).collect()
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert Counter((row.doc_id, row.lang) for row in actual) == Counter(
        (doc_id, lang) for doc_id, _, lang in rows
    )
    assert all(row[added] not in (None, "given") for row in actual)
    assert {row[name] for row in actual for name in EXTRA_COLUMNS} == {"given"}
    first, second = (row for row in actual if row.text == "twice")
    assert first == second


@pytest.mark.parametrize("added", OPERATORS)
def test_empty_input_returns_no_rows(spark, added):
    assert OPERATORS[added](create_documents(spark, [], added)).collect() == []
