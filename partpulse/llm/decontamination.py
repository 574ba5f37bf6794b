"""Detect benchmark contamination: documents that contain verbatim or paraphrased benchmark items.

Candidates come from embedding every document passage in a latent space and comparing it with the benchmark passages.
A short verbatim copy barely affects its passage embedding, so word n-grams are also looked up by hash. For each high
cosine similarity or n-gram match, the surrounding words are verified against the item using the longest common
subsequence with its question and the presence of its answer. The search does not shuffle documents.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    floor,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
)

from partpulse.functions.columns import union_all
from partpulse.llm.batches import annotate
from partpulse.llm.corpus import document_key, join_results
from partpulse.llm.latent_space import (
    PASSAGE_WORDS,
    RANK,
    STRIDE_WORDS,
    LatentSpace,
    Passages,
)
from partpulse.llm.word_runs import NgramIndex
from partpulse.llm.words import LETTER_OR_DIGIT, Words
from partpulse.operators.ordering import Ordering
from partpulse.sinks.scratch import eager_checkpoint

_LEAKS_TYPE = "array<struct<item_id: long, overlap: double, has_answer: boolean, is_quoted: boolean>>"
_COSINES_PER_BATCH = 2**18


class LeakEvidence(NamedTuple):
    """The fraction of question words matched in order, and whether the text contains the answer or a long quotation."""

    overlap: float
    has_answer: bool
    is_quoted: bool


class BenchmarkItem:
    """The word hashes of a benchmark item. The last ``answer_length`` words are its answer."""

    def __init__(self, words: list[int], answer_length: int) -> None:
        self.words = words
        self.question = words[:-answer_length]
        self.answer = words[-answer_length:]
        self._places: dict[int, int] = {}
        for position, word in enumerate(self.question):
            self._places[word] = self._places.get(word, 0) | 1 << position

    def overlap(self, words: Sequence[int]) -> float:
        """Return the LCS length as a fraction of the question length, using bit vectors (Crochemore et al., 2001)."""
        unmatched = full_mask = (1 << len(self.question)) - 1
        for position_mask in filter(None, map(self._places.get, words)):
            matched = unmatched & position_mask
            unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
        return (len(self.question) - unmatched.bit_count()) / max(len(self.question), 1)

    def words_for(self, overlap: float) -> int:
        """Return the minimum number of question words (at least one) needed to reach ``overlap``."""
        return bisect_left(
            range(len(self.question) + 1),
            overlap,
            lo=1,
            key=lambda count: count / len(self.question),
        )


@dataclass(frozen=True)
class Decontaminator:
    """Detect and remove benchmark leaks. A document leaks an item if any span of it meets one of these rules.

    - It contains ``min_overlap`` of the question's words in order, within 1.5 times the question's length.
    - It contains ``min_answered_overlap`` of them under the same conditions, and the answer appears nearby.
    - It quotes ``quoted_words`` consecutive words of the item.

    A contiguous excerpt that is long enough to meet one of these rules is always detected. Other spans, such as
    paraphrases, are verified only if they reach ``min_cosine``, which is less likely for short spans when the
    benchmark is large. The latent space has ``rank`` dimensions and is fitted on all document and benchmark passages.

    Case and punctuation are ignored. Items shorter than ``min_words`` words are skipped because they would match by
    chance. If only the question is that short, an exact match of the whole item replaces the first two rules.
    The benchmark is broadcast in blocks of ``block_bytes``, and the documents are scanned once per block.
    With multiple blocks, only the detected leaks are materialized, then attached to the documents in a single join.
    """

    min_overlap: float = 0.7
    min_answered_overlap: float = 0.5
    quoted_words: int = 13
    min_words: int = 6
    min_cosine: float = 0.5
    rank: int = RANK
    block_bytes: int = 2**22

    def find_leaks(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Add a ``leaks`` column with the ``item_id`` and evidence of each leaked item, and a ``contaminated`` flag.

        ``benchmark`` has an integer ``item_id``, a ``text`` and an optional ``answer``, which defaults to the last
        quarter of the text. Items with a null text are skipped, duplicate items count once, and a null ``item_id``
        is reported as null. Null and empty documents have no leaks. Texts are never truncated, and each row is
        searched independently.
        """
        answer = (
            coalesce(col("answer").cast("string"), lit(""))
            if "answer" in benchmark.columns
            else lit("")
        )
        items = (
            benchmark.filter(col("text").isNotNull())
            .select("item_id", "text", answer.alias("answer"))
            .distinct()
        )
        queries = items.select(concat_ws(" ", "text", "answer").alias("text"))
        space = LatentSpace.fit(docs, queries, self.rank)
        items_by_block = self._in_blocks(items)
        block_ids = sorted(
            block_id
            for (block_id,) in items_by_block.select("number").distinct().collect()
        )

        def broadcast_index(block_id: int) -> Broadcast[_BenchmarkIndex]:
            block = items_by_block.filter(col("number") == block_id).collect()
            return docs.sparkSession.sparkContext.broadcast(
                _BenchmarkIndex(block, space, self)
            )

        if len(block_ids) > 1:
            matches = union_all(
                _find_leaks(docs, broadcast_index(i)) for i in block_ids
            ).groupBy("document")
            annotated = join_results(
                docs, matches.agg(flatten(collect_list("leaks")).alias("leaks"))
            )
        elif block_ids:
            annotated = _with_leaks(docs, broadcast_index(block_ids[0]))
        else:
            annotated = docs.withColumn("leaks", lit(None))
        leaks = sort_array(coalesce("leaks", array().cast(_LEAKS_TYPE)))
        return annotated.withColumn("leaks", leaks).withColumn(
            "contaminated", size("leaks") > 0
        )

    def remove_leaks(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Drop the rows that ``find_leaks`` flags as contaminated, preserving the input columns."""
        wrapped = docs.select("doc_id", "text", struct("*").alias("given"))
        return (
            self.find_leaks(wrapped, benchmark)
            .filter("not contaminated")
            .select("given.*")
        )

    def evidence(self, item: BenchmarkItem, words: list[int]) -> LeakEvidence | None:
        """Return evidence that the span ``words`` leaks ``item``, or ``None`` if it does not."""
        max_overlap = item.overlap(words)
        max_match_length = round(max_overlap * len(item.question)) + len(item.answer)
        ngram_size = min(self.quoted_words, len(item.words))
        may_overlap = max_overlap >= self.min_answered_overlap and self.is_distinctive(
            item.question
        )
        is_verbatim = max_match_length >= ngram_size and _has_common_ngram(
            item.words, words, ngram_size
        )
        if not may_overlap and not is_verbatim:
            return None
        overlap = 0.0
        window_size = len(item.question) * 3 // 2
        for start in range(0, len(words), len(item.question) // 8 + 1):
            if (
                overlap := max(
                    overlap, item.overlap(words[start : start + window_size])
                )
            ) == max_overlap:
                break
        has_answer = _has_common_ngram(item.answer, words, len(item.answer))
        is_leak = is_verbatim or overlap >= (
            self.min_answered_overlap if has_answer else self.min_overlap
        )
        return (
            LeakEvidence(
                overlap, has_answer, is_verbatim and ngram_size == self.quoted_words
            )
            if is_leak
            else None
        )

    def is_distinctive(self, words: list[int]) -> bool:
        """Return whether ``words`` is long enough to avoid chance matches."""
        return len(words) >= max(self.min_words, 1)

    def leaking_runs(self, item: BenchmarkItem) -> Iterator[tuple[int, range]]:
        """Yield, for each rule, the size and start offsets of the item's shortest n-grams that alone satisfy it."""
        num_words = len(item.words)
        ngram_size = min(self.quoted_words, num_words)
        yield ngram_size, range(num_words - ngram_size + 1)
        if not self.is_distinctive(item.question):
            return
        if (ngram_size := item.words_for(self.min_overlap)) < self.quoted_words:
            yield ngram_size, range(len(item.question) - ngram_size + 1)
        if (
            ngram_size := item.words_for(self.min_answered_overlap) + len(item.answer)
        ) < self.quoted_words:
            yield ngram_size, range(num_words - ngram_size + 1)[-1:]

    def _in_blocks(self, items: DataFrame) -> DataFrame:
        """Assign each item a block ``number``. A block holds at most ``block_bytes`` plus one item."""
        order = Ordering(["item_id", "text", "answer"])
        item_bytes = octet_length("text").cast("long") + octet_length("answer") + 64
        totals = order.with_running_sums(order.in_blocks(items), bytes=item_bytes)
        return eager_checkpoint(
            totals.select(
                *items.columns, floor(col("bytes") / self.block_bytes).alias("number")
            )
        )


class _BenchmarkIndex:
    """Search index for one benchmark block, holding its items, their n-grams and their passage embeddings."""

    def __init__(
        self, rows: list[Row], space: LatentSpace, rules: Decontaminator
    ) -> None:
        self.space, self.rules = space, rules
        self.ids = [row.item_id for row in rows]
        passages = Passages([f"{row.text} {row.answer}" for row in rows])
        answer_sizes = np.diff(
            Words.of([row.answer for row in rows], LETTER_OR_DIGIT).bounds
        )
        words = np.split(passages.words.hashes, passages.words.bounds[1:-1])
        self.items = [
            BenchmarkItem(seq.tolist(), n or len(seq) // 4)
            for seq, n in zip(words, answer_sizes, strict=True)
        ]
        eligible = [rules.is_distinctive(item.words) for item in self.items]
        ngrams = (
            rules.leaking_runs(item) if keep else ()
            for item, keep in zip(self.items, eligible, strict=True)
        )
        self.runs = NgramIndex(passages.words, ngrams)
        passage_mask = np.array(eligible)[passages.owners]
        self.owners = passages.owners[passage_mask]
        self.offsets = passages.offsets[passage_mask]
        self.vectors = space.embed(passages)[passage_mask]

    def leaks(self, texts: list[str]) -> list[list[tuple]]:
        """Return, for each text, the ID and strongest evidence of every item it leaks."""
        passages = Passages(texts)
        words = np.split(passages.words.hashes, passages.words.bounds[1:-1])
        results: list[dict[int, LeakEvidence]] = [{} for _ in texts]
        for text_idx, item_idx, offset in {
            *self._candidates(passages),
            *self._copies(passages.words),
        }:
            item = self.items[item_idx]
            margin = PASSAGE_WORDS + len(item.words) // 2
            span = words[text_idx][
                max(offset - margin, 0) : offset + len(item.words) + margin
            ]
            if evidence := self.rules.evidence(item, span.tolist()):
                results[text_idx][item_idx] = max(
                    evidence, results[text_idx].get(item_idx, evidence)
                )
        return [
            [(self.ids[item_idx], *evidence) for item_idx, evidence in matches.items()]
            for matches in results
        ]

    def _candidates(self, passages: Passages) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, estimated word offset of the item in the text) for similar passage pairs."""
        vectors = self.space.embed(passages)
        batch_size = max(_COSINES_PER_BATCH // max(len(self.vectors), 1), 64)
        for start in range(0, len(vectors) if len(self.vectors) else 0, batch_size):
            matches = np.flatnonzero(
                vectors[start : start + batch_size] @ self.vectors.T
                >= self.rules.min_cosine
            )
            rows = start + matches // len(self.vectors)
            cols = matches % len(self.vectors)
            offsets = passages.offsets[rows] - self.offsets[cols]
            yield from zip(
                passages.owners[rows].tolist(),
                self.owners[cols].tolist(),
                offsets.tolist(),
                strict=True,
            )

    def _copies(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Return candidates from n-gram matches, aligned to stride boundaries to avoid verifying a span twice."""
        return (
            (text_idx, item_idx, pos - pos % STRIDE_WORDS)
            for text_idx, item_idx, pos in self.runs.matches(words)
        )


def _with_leaks(docs: DataFrame, index: Broadcast[_BenchmarkIndex]) -> DataFrame:
    return annotate(
        docs, lambda texts: [index.value.leaks(texts)], f"leaks {_LEAKS_TYPE}"
    )


def _find_leaks(docs: DataFrame, index: Broadcast[_BenchmarkIndex]) -> DataFrame:
    """Return ``leaks`` per contaminated ``document``, checkpointed eagerly so executors can release the broadcast."""
    contaminated = _with_leaks(docs.select("doc_id", "text"), index).filter(
        size("leaks") > 0
    )
    matches = eager_checkpoint(
        contaminated.select(document_key().alias("document"), "leaks").distinct()
    )
    index.unpersist()
    return matches


def _has_common_ngram(left: list[int], right: list[int], n: int) -> bool:
    """Return whether the two word sequences share ``n`` consecutive words."""
    left_ngrams, right_ngrams = (
        zip(*(words[i:] for i in range(n)), strict=False) for words in (left, right)
    )
    return not set(left_ngrams).isdisjoint(right_ngrams)
