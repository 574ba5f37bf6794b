from __future__ import annotations

import random

import numpy as np

from partpulse.llm.words import GOLDEN_GAMMA, Words, mix64
from tests.llm.support import random_text


def polynomial_hash(word: str) -> int:
    return (
        sum(
            pow(int(GOLDEN_GAMMA), i, 2**64) * (ord(char) + 1)
            for i, char in enumerate(word)
        )
        % 2**64
    )


def test_word_hash_is_independent_of_position():
    texts = [
        "",
        random_text(random.Random(1), 3000),
        " ",
        "x" * 5000 + " Straße 中文",
        "one",
    ]
    expected = [
        polynomial_hash(word) for text in texts for word in text.casefold().split()
    ]
    assert (
        Words.of(texts).hashes.tolist() == mix64(np.array(expected, np.uint64)).tolist()
    )


def test_texts_without_words_have_no_hashes():
    words = Words.of(["", " \n"])
    assert words.hashes.size == 0 and words.bounds.tolist() == [0, 0, 0]
