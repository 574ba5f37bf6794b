from __future__ import annotations

import random
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from partpulse.llm.chain_crf import ChainCrf
from partpulse.llm.corpus import is_held_out, read_table
from partpulse.llm.line_quality import QualityModel, score_quality
from partpulse.llm.queries import document_quality
from tests.llm.support import (
    collect_sorted,
    create_docs_with_ids,
    random_text,
    table,
    words,
)

LABELS_SCHEMA = "doc_id long, quality int"


def good_line(rng: random.Random) -> str:
    return f"{random_text(rng, rng.randint(8, 30)).capitalize()}."


def bad_line(rng: random.Random) -> str:
    """Generate a synthetic low-quality line."""
    return " ".join(f"{word.upper()}!!" for word in words(rng, rng.randint(8, 30)))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(8)
    texts = [
        "\n".join((bad_line, good_line)[n % 2](rng) for _ in range(5))
        for n in range(60)
    ]
    labels = [(n, n % 2) for n in range(62)] + [
        (None, 1),
        (1, None),
        (2, 1),
        (3, 7),
        (5, 1),
    ]
    return QualityModel.fit(
        create_docs_with_ids(spark, [*texts, None]), table(spark, labels, LABELS_SCHEMA)
    )


def test_crf_marginals_match_brute_force():
    bounds = np.array([0, 0, 1, 7, 9])
    features = np.random.default_rng(9).normal(size=(9, 3))
    crf = ChainCrf(np.array([1.5, -0.5, 0.2]), coupling=1.3)
    marginals = crf.marginals(features, bounds)
    for start, end in pairwise(bounds[1:]):
        labellings = np.array(list(product([0, 1], repeat=end - start)))
        num_self_transitions = (np.diff(labellings) == 0).sum(axis=1)
        potentials = np.exp(
            labellings @ features[start:end] @ crf.weights
            + crf.coupling * num_self_transitions
        )
        assert marginals[start:end] == pytest.approx(
            potentials @ labellings / potentials.sum()
        )


def test_crf_fit_recovers_true_parameters():
    rng = np.random.default_rng(10)
    labels = np.cumsum(rng.random(20_000) < 0.1) % 2
    features = (2 * labels - 1 + rng.normal(size=len(labels)))[:, None]
    crf = ChainCrf.fit(features, labels, np.arange(0, len(labels) + 1, 50))
    assert [*crf.weights, crf.coupling] == pytest.approx([2, np.log(9)], abs=0.15)


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    rng = random.Random(11)
    lines = [
        make_line(rng)
        for make_line in (good_line, good_line, bad_line, bad_line, bad_line, good_line)
    ]
    mixed_row, *blank_rows = collect_sorted(
        score_quality(
            create_docs_with_ids(spark, ["\n\n".join(lines), None, "", " \n"]), model
        )
    )
    assert [round(score) for score in mixed_row.line_scores] == [1, 1, 0, 0, 0, 1]
    assert mixed_row.score == pytest.approx(
        np.average(mixed_row.line_scores, weights=list(map(len, lines)))
    )
    assert [(row.score, row.line_scores) for row in blank_rows] == [(0.0, [])] * 3


def test_model_fit_without_labels_gives_neutral_score(spark):
    docs = create_docs_with_ids(spark, ["A line.\nAnother"])
    assert (
        score_quality(docs, QualityModel.fit(docs, table(spark, [], LABELS_SCHEMA)))
        .first()
        .score
        == 0.5
    )


def test_held_out_predictions_are_accurate_without_label_leakage(spark, sample, output):
    labels_df = read_table(spark, sample, "labels")
    read_table(spark, sample, "documents").write.parquet(f"{output}/documents.parquet")
    flipped_quality = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels_df.withColumn("quality", flipped_quality).write.parquet(
        f"{output}/labels.parquet"
    )
    scored_df = document_quality(spark, output)
    assert collect_sorted(scored_df) == collect_sorted(document_quality(spark, sample))
    held_out_df = scored_df.filter("held_out").join(labels_df, "doc_id")
    recall_df = held_out_df.groupBy("quality").agg(
        expr("avg(int(quality = predicted))")
    )
    assert min(recall for _, recall in recall_df.collect()) > 0.9
