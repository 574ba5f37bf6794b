"""Count greedy WordPiece tokens in linear time using the LinMaxMatch automaton (Song et al., 2021).

When the vocabulary trie has no transition for the next character, a failure link points to the node for the suffix
that remains after popping the longest matching prefix pieces. Only the number of popped pieces is stored, so tokens
are never materialized and no backtracking is needed.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from partpulse.llm.batches import annotate
from partpulse.llm.piece_model import load_model, text_piece_ids
from partpulse.llm.words import group_sums

# Each punctuation mark, symbol and Han ideograph is treated as a separate word.
_STANDALONE_CHAR_PATTERN = r"([\p{P}\p{S}\p{Han}])"
_ROOT, _WORD_START, _NO_LINK = 0, 1, -1


class PieceAutomaton:
    """A trie of ``pieces`` with failure links. Word-initial pieces must be prefixed with a space."""

    def __init__(self, pieces: Iterable[str]) -> None:
        self._children: list[dict[str, int]] = [{" ": _WORD_START}, {}]
        terminals = {self._insert(piece) for piece in pieces}
        self._links = [_NO_LINK] * len(self._children)
        self._pops = [0] * len(self._children)
        queue = deque([_ROOT])
        while queue:
            parent = queue.popleft()
            for char, node in self._children[parent].items():
                self._links[node], self._pops[node] = (
                    (_ROOT, 1) if node in terminals else self._fall(parent, char)
                )
                queue.append(node)

    @classmethod
    def from_word_pieces(
        cls, pieces: Iterable[str], continuation: str = "##"
    ) -> PieceAutomaton:
        """Build an automaton from a WordPiece vocabulary, where non-initial pieces have the ``continuation`` prefix."""
        return cls(
            (
                piece[len(continuation) :]
                if piece.startswith(continuation)
                else f" {piece}"
            )
            for piece in pieces
        )

    @classmethod
    def from_sentencepiece(cls, path: str | Path | None = None) -> PieceAutomaton:
        """Build an automaton from a SentencePiece model, whose vocabulary marks word-initial pieces."""
        return cls(text_piece_ids(load_model(path)))

    def count(self, word: str) -> int:
        """Return the greedy longest-match token count for ``word``, or 0 if it cannot be fully tokenized."""
        children = self._children
        links = self._links
        pops = self._pops
        node, total = _WORD_START, 0
        for char in word:
            while char not in children[node]:
                total += pops[node]
                if (node := links[node]) == _NO_LINK:
                    return 0
            node = children[node][char]
        while node != _ROOT:
            total += pops[node]
            if (node := links[node]) == _NO_LINK:
                return 0
        return total

    def _insert(self, piece: str) -> int:
        node = _ROOT
        for char in piece:
            node = self._children[node].setdefault(char, len(self._children))
            if node == len(self._children):
                self._children.append({})
        return node

    def _fall(self, parent: int, char: str) -> tuple[int, int]:
        """Compute the failure link and pop count for a non-terminal child of ``parent``."""
        node = self._links[parent]
        pop_count = self._pops[parent]
        while node != _NO_LINK and char not in self._children[node]:
            node, pop_count = self._links[node], pop_count + self._pops[node]
        return (
            (_NO_LINK, 0)
            if node == _NO_LINK
            else (self._children[node][char], pop_count)
        )


def count_tokens(docs: DataFrame, automaton: PieceAutomaton) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` (words that cannot be tokenized, counted as one token each).

    Words are split on whitespace. All counts are 0 for null, empty and blank texts. Texts and words are never
    truncated, and each row is processed independently.
    """
    automaton_bc = docs.sparkSession.sparkContext.broadcast(automaton)

    def count_batch(texts: list[str]) -> list[np.ndarray]:
        spaced = pc.replace_substring_regex(
            pa.array(texts, pa.large_string()), _STANDALONE_CHAR_PATTERN, r" \1 "
        )
        words = pc.utf8_split_whitespace(spaced)
        encoded = words.values.dictionary_encode()
        token_counts = np.fromiter(
            map(
                automaton_bc.value.count,
                encoded.dictionary.to_numpy(zero_copy_only=False),
            ),
            np.int64,
        )
        is_word = pc.binary_length(encoded.dictionary).to_numpy() > 0
        metrics = (
            is_word,
            is_word * np.maximum(token_counts, 1),
            is_word & (token_counts == 0),
        )
        return [
            group_sums(
                metric.take(encoded.indices.to_numpy()), words.offsets.to_numpy()
            )
            for metric in metrics
        ]

    return annotate(docs, count_batch, "n_words long, n_tokens long, n_unknown long")
