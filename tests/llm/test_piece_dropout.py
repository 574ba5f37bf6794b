from __future__ import annotations

import random
from functools import cache

import numpy as np
import pytest
from pyspark.sql.functions import every, expr

from partpulse.llm.piece_dropout import decode, encode
from partpulse.llm.piece_model import PieceModel, load_model, text_piece_ids
from partpulse.llm.queries import dropout_encodings
from partpulse.llm.words import GOLDEN_GAMMA, mix64
from tests.llm.support import collect_sorted, create_docs_with_ids, random_text, table

TEXTS = [
    "The quick brown fox jumps over the lazy dog.",
    "  two  spaces,\ttabs\r\nand line ends \n",
    "Übergrößenträger, привет, 你好世界, 😀 and \U0010fffd",
    "<s> is text here, and so is <0x41>",
    " " * 200 + "=" * 300 + "thethethe" * 40,
    "a",
    random_text(random.Random(1), 400, "el"),
]


@pytest.fixture(scope="module")
def model():
    return PieceModel()


def reference_encode(
    text: str, doc_seed: int, dropout: float, vocab: dict[str, int], processor
) -> list[int]:
    """Encode ``text`` with naive BPE-dropout, rescanning all adjacent pairs for the best merge at each step."""
    symbols = list(enumerate(f" {text}"))
    dropped_merges = set()
    get_score = cache(processor.get_score)
    while True:
        pairs = [
            (symbols[i][0], symbols[i][1] + symbols[i + 1][1], i)
            for i in range(len(symbols) - 1)
        ]
        candidates = [
            pair
            for pair in pairs
            if pair[1] in vocab and pair[:2] not in dropped_merges
        ]
        if not candidates:
            break
        start, piece, index = min(
            candidates, key=lambda pair: (-get_score(vocab[pair[1]]), pair[0])
        )
        draw = mix64(
            np.array(
                [(doc_seed + start * int(GOLDEN_GAMMA)) % 2**64 ^ vocab[piece]],
                np.uint64,
            )
        )[0]
        if draw / 2**64 < dropout:
            dropped_merges.add((start, piece))
        else:
            symbols[index : index + 2] = [(start, piece)]
    token_groups = [
        [s] if s in vocab else [f"<0x{byte:02X}>" for byte in s.encode()]
        for _, s in symbols
    ]
    return [
        processor.piece_to_id(token.replace(" ", "▁"))
        for group in token_groups
        for token in group
    ]


def test_zero_dropout_matches_sentencepiece(spark, model):
    rows = collect_sorted(encode(create_docs_with_ids(spark, TEXTS), model, dropout=0))
    assert [row.token_ids for row in rows] == load_model().encode(TEXTS)


@pytest.mark.parametrize("dropout", [0.1, 0.6, 1.0])
def test_dropout_matches_reference_encoder(spark, model, dropout):
    processor = load_model()
    vocab = text_piece_ids(processor)
    docs = create_docs_with_ids(spark, TEXTS).withColumn(
        "key", expr("xxhash64(7L, doc_id)")
    )
    for row in encode(docs, model, dropout, seed=7).collect():
        assert row.token_ids == reference_encode(
            row.text, row.key, dropout, vocab, processor
        )
        assert processor.decode(row.token_ids) == row.text
        assert row.lossless and row.n_tokens == len(row.token_ids)


def test_segmentations_vary_with_seed_and_document_but_not_with_partitioning(
    spark, model
):
    docs = create_docs_with_ids(spark, [TEXTS[-1]] * 4)
    baseline, coalesced, reseeded = (
        [tuple(row.token_ids) for row in collect_sorted(encode(df, model, seed=seed))]
        for df, seed in [(docs, 0), (docs.coalesce(1), 0), (docs, 1)]
    )
    assert baseline == coalesced
    assert len({*baseline, *reseeded}) == 8


def test_encode_decode_round_trip(spark, model):
    texts = [*TEXTS, "▁ a literal ▁mark", " ", "", None]
    decoded_df = decode(
        encode(create_docs_with_ids(spark, texts), model, dropout=0.3).drop("text"),
        model,
    )
    assert [row.text for row in collect_sorted(decoded_df)] == [
        text or "" for text in texts
    ]


def test_decode_handles_null_special_and_invalid_token_ids(spark, model):
    word_id, lead_byte_id = load_model().piece_to_id(["▁word", "<0xC3>"])
    token_id_lists = [
        None,
        [],
        [1, word_id, 2],
        [word_id, None, -5, 10**6],
        [lead_byte_id],
    ]
    decoded_df = decode(
        table(spark, enumerate(token_id_lists), "doc_id long, token_ids array<int>"),
        model,
    )
    assert [row.text for row in collect_sorted(decoded_df)] == [
        None,
        "",
        "word",
        "word���",
        "�",
    ]


def test_sample_encoding_is_lossless(spark, sample):
    assert dropout_encodings(spark, sample).agg(every("lossless")).first()[0]
