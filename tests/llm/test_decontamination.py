from __future__ import annotations

import random
import re
from collections.abc import Iterator
from contextlib import suppress
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from partpulse.llm.corpus import read_table
from partpulse.llm.decontamination import Decontaminator, BenchmarkItem
from partpulse.llm.latent_space import NUM_TERMS, LatentSpace, Passages
from partpulse.llm.queries import benchmark_leaks
from partpulse.sinks.scratch import get_checkpoint_folder
from tests.llm.support import (
    replace_random_words,
    collect_sorted,
    create_docs_with_ids,
    random_text,
    table,
)

ITEMS_SCHEMA = "item_id long, text string"
SHORT_LISTS = st.lists(st.integers(0, 4), min_size=1, max_size=80)


def tokens(text: str) -> list[int]:
    return [hash(word) for word in re.findall(r"[^\W_]+", text.casefold())]


def leaked_pairs(df) -> set[tuple[int, int]]:
    return {(row.doc_id, leak.item_id) for row in df.collect() for leak in row.leaks}


def read_checkpoint_files(spark) -> Iterator[bytes]:
    for file in Path(get_checkpoint_folder(spark).path).rglob("part-*"):
        # Spark may clean up checkpoints from earlier tests at any time.
        with suppress(FileNotFoundError):
            yield file.read_bytes()


@settings(deadline=None)
@given(SHORT_LISTS, SHORT_LISTS)
def test_bit_parallel_lcs_matches_dynamic_programming(question, words):
    lengths = np.zeros((len(question) + 1, len(words) + 1), int)
    for i, j in np.ndindex(len(question), len(words)):
        lengths[i + 1, j + 1] = max(
            lengths[i, j] + (question[i] == words[j]),
            lengths[i, j + 1],
            lengths[i + 1, j],
        )
    assert BenchmarkItem([*question, 9], 1).overlap(words) == lengths[-1, -1] / len(
        question
    )


def test_randomised_svd_matches_leading_subspace_of_exact_svd(spark):
    rng = random.Random(12)
    topics = [random_text(rng, 30) for _ in range(4)]
    texts = [replace_random_words(rng, topic, 3) for topic in topics for _ in range(20)]
    space = LatentSpace.fit(
        create_docs_with_ids(spark, []), create_docs_with_ids(spark, texts), rank=4
    )
    counts = np.array(
        [
            np.bincount(Passages([text]).strides.ravel(), minlength=NUM_TERMS)
            for text in texts
        ],
        float,
    )
    counts[:, 0] = 0
    exact_basis = np.linalg.svd(
        counts / np.linalg.norm(counts, axis=1, keepdims=True), full_matrices=False
    ).Vh[:4]
    assert np.linalg.svd(
        exact_basis @ np.linalg.qr(space.term_vectors).Q
    ).S == pytest.approx(np.ones(4), abs=0.02)


def test_latent_space_fit_uses_every_document_in_large_corpus(spark):
    rng = random.Random(23)
    common_text = " ".join(f"word{i}" for i in range(16))
    rare_texts = [random_text(rng, 32, "el") for _ in range(12)]
    docs = create_docs_with_ids(spark, [*[f"{common_text} " * 20_000] * 3, *rare_texts])
    space = LatentSpace.fit(docs, create_docs_with_ids(spark, []))
    rare_terms = np.setdiff1d(
        Passages(rare_texts).strides, [0, *Passages([common_text]).strides.ravel()]
    )
    assert np.linalg.norm(space.term_vectors[rare_terms], axis=1).min() > 1
    assert space.term_vectors.shape[1] == len(rare_texts) + 1


@pytest.mark.parametrize("block_bytes", [Decontaminator.block_bytes, 500])
def test_reports_each_type_of_leak_evidence(spark, block_bytes):
    rng = random.Random(13)
    questions = [random_text(rng, 24, "el") for _ in range(3)]
    items = [
        (0, questions[0], "forty two"),
        (1, questions[1], None),
        (None, questions[2], None),
    ]
    items += [items[1], (3, None, None), (4, "", ""), (5, "ka ki", None)]
    partial_question = " ".join(
        "other" if i % 5 in (1, 3) else word
        for i, word in enumerate(questions[0].split())
    )
    insertions = [
        questions[0].upper().replace(" ", ",\n"),
        f"{partial_question}? Forty-two!",
        f"{partial_question}? Seven!",
        " ".join(questions[0].split()[:14]),
        f"{questions[1]} {random_text(rng, 40_000)} {questions[2]}",
        "ka ki",
    ]
    docs = create_docs_with_ids(
        spark,
        [
            *(
                f"{random_text(rng, 70)} {part} {random_text(rng, 70)}"
                for part in insertions
            ),
            None,
            "",
        ],
    )
    benchmark = table(spark, items, f"{ITEMS_SCHEMA}, answer string")
    rows = collect_sorted(
        Decontaminator(block_bytes=block_bytes).find_leaks(docs, benchmark)
    )
    assert [[tuple(leak) for leak in row.leaks] for row in rows] == [
        [(0, 1.0, False, True)],
        [(0, 14 / 24, True, False)],
        [],
        [(0, 14 / 24, False, True)],
        [(None, 1.0, True, True), (1, 1.0, True, True)],
        *[[]] * 3,
    ]
    assert [row.contaminated for row in rows] == [bool(row.leaks) for row in rows]


def test_retrieval_of_reworded_items_closely_matches_brute_force(spark, sample):
    rng = random.Random(14)
    decontaminator = Decontaminator()
    texts = [
        row.text
        for row in collect_sorted(
            read_table(spark, sample, "documents").filter("length(text) > 600")
        )
    ]
    items = [
        " ".join(re.findall(r"\w+", text)[5 : rng.randint(20, 65)])
        for text in texts[:300]
    ]
    reworded = [replace_random_words(rng, item, rng.randint(0, 6)) for item in items]
    doc_texts = [
        f"{text[:300]} {item} {text[-300:]}"
        for text, item in zip(texts[300:600], reworded, strict=True)
    ]
    parsed_items = [
        BenchmarkItem(tokens(item), len(tokens(item)) // 4) for item in items
    ]
    expected = {
        (doc_id, item_id)
        for doc_id, words in enumerate(map(tokens, doc_texts))
        for item_id, item in enumerate(parsed_items)
        if decontaminator.evidence(item, words)
    }
    actual = leaked_pairs(
        decontaminator.find_leaks(
            create_docs_with_ids(spark, doc_texts),
            table(spark, enumerate(items), ITEMS_SCHEMA),
        )
    )
    assert len(expected) > 250
    assert len(actual & expected) >= 0.97 * len(actual | expected)


def test_finds_all_short_verbatim_leaks_in_large_benchmark(spark):
    rng = random.Random(20)
    # (item length, copy start, copy stop) in words: quotations, whole items, most of a question, half with the answer.
    leak_cases = [
        (40, 0, 13),
        (40, 11, 24),
        (40, 27, 40),
        (8, 0, 8),
        (12, 0, 12),
        (16, 0, 16),
        (16, 2, 11),
        (16, 6, 16),
    ]
    items, doc_texts = [], []
    for size, start, stop in leak_cases * 30:
        items.append(random_text(rng, size))
        doc_texts.append(
            " ".join(
                [
                    random_text(rng, rng.randint(20, 60)),
                    *items[-1].split()[start:stop],
                    random_text(rng, 40),
                ]
            )
        )
    items += [random_text(rng, 30) for _ in range(3000)]
    actual = leaked_pairs(
        Decontaminator().find_leaks(
            create_docs_with_ids(spark, doc_texts),
            table(spark, enumerate(items), ITEMS_SCHEMA),
        )
    )
    assert {(i, i) for i in range(len(doc_texts))} - actual == set()
    for doc_id, item_id in actual:
        item_tokens = tokens(items[item_id])
        assert Decontaminator().evidence(
            BenchmarkItem(item_tokens, len(item_tokens) // 4), tokens(doc_texts[doc_id])
        )


def test_shared_ngram_flags_all_matching_items_regardless_of_cosine_similarity(spark):
    rng = random.Random(21)
    ngram = [f"word{i}" for i in range(13)]
    quote = " ".join(ngram)
    items = [
        (size, f"{random_text(rng, size, 'el')} {' '.join(ngram[:-1])}", ngram[-1])
        for size in range(10, 90)
    ]
    benchmark = table(
        spark, [*items, (0, "again " * 500, None)], f"{ITEMS_SCHEMA}, answer string"
    )
    texts = [
        quote,
        f"{random_text(rng, 99)} {quote}",
        " ".join(ngram[:-1]),
        ngram[-1],
        "again " * 13,
        "again " * 12,
    ]
    docs = create_docs_with_ids(spark, texts).coalesce(1).sortWithinPartitions("doc_id")
    # Cosine similarity cannot reach 2, so only shared n-grams can generate candidates.
    actual = leaked_pairs(Decontaminator(min_cosine=2).find_leaks(docs, benchmark))
    assert actual == {(doc_id, item[0]) for doc_id in (0, 1) for item in items} | {
        (4, 0)
    }


def test_item_with_short_question_requires_ngram_or_full_match(spark):
    rng = random.Random(22)
    question = "what is this story about"
    answer = random_text(rng, 100, "el")
    answer_only = random_text(rng, 20, "ru")
    items = [
        (0, question, answer),
        (1, "", answer_only),
        (2, "who wrote it", "the old miller"),
        (3, "why not", "too late"),
    ]
    insertions = [
        f"{question}? {answer}",
        " ".join(answer.split()[50:63]),
        answer_only,
        "Who wrote it? The old miller.",
        question,
        " ".join(answer.split()[50:62]),
        "Who wrote to the old miller?",
        "Why not? Too late.",
    ]
    docs = create_docs_with_ids(
        spark,
        [
            f"{random_text(rng, 70)} {part} {random_text(rng, 70)}"
            for part in insertions
        ],
    )
    rows = collect_sorted(
        Decontaminator().find_leaks(
            docs, table(spark, items, f"{ITEMS_SCHEMA}, answer string")
        )
    )
    assert [[tuple(leak) for leak in row.leaks] for row in rows] == [
        [(0, 1.0, True, True)],
        [(0, 0.0, False, True)],
        [(1, 0.0, True, True)],
        [(2, 1.0, True, False)],
        *[[]] * 4,
    ]


def test_multi_block_run_handles_duplicate_rows_without_checkpointing_text(spark):
    rng = random.Random(19)
    marker = "a sentence that only this corpus has"
    items = [random_text(rng, 30, "el") for _ in range(3)]
    contaminated = f" {random_text(rng, 60)} ".join([marker, *items])
    docs = table(
        spark,
        [
            (1, contaminated),
            (1, contaminated),
            (1, marker),
            (None, contaminated),
            (None, None),
        ],
    )
    benchmark = table(spark, enumerate(items), ITEMS_SCHEMA)
    result_df = Decontaminator(block_bytes=100).find_leaks(
        docs.withColumn("leaks", docs.text), benchmark
    )
    actual = sorted(
        (row.text == contaminated, [leak.item_id for leak in row.leaks])
        for row in result_df.collect()
    )
    assert actual == [(False, [])] * 2 + [(True, [0, 1, 2])] * 3
    assert not any(
        marker.encode() in content for content in read_checkpoint_files(spark)
    )


def test_empty_benchmark_removes_no_documents(spark):
    assert (
        Decontaminator()
        .remove_leaks(
            create_docs_with_ids(spark, ["some words", None]),
            table(spark, [], ITEMS_SCHEMA),
        )
        .count()
        == 2
    )


def test_sample_leaks_match_substring_search(spark, sample):
    docs, items = (
        read_table(spark, sample, name).collect() for name in ("documents", "benchmark")
    )
    texts = {doc.doc_id: doc.text.casefold() for doc in docs}
    expected = {
        (doc_id, item.item_id)
        for doc_id in texts
        for item in items
        if item.text.casefold() in texts[doc_id]
    }
    assert leaked_pairs(benchmark_leaks(spark, sample)) == expected != set()
