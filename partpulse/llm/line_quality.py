"""Document quality scoring with a conditional random field (CRF) that labels each line as good or bad.

Features are language-independent and cover the character distribution, repetition and shape of each line and its
adjacent lines. Training labels are document-level, so each line inherits its document's label. Documents are
concatenated for training so that the sequences contain label transitions.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, posexplode, xxhash64

from partpulse.llm.batches import annotate
from partpulse.llm.chain_crf import ChainCrf
from partpulse.llm.corpus import document_key
from partpulse.llm.words import (
    LETTER_OR_DIGIT,
    Characters,
    Words,
    group_bounds,
    character_class,
    group_sums,
    group_ids,
)

MAX_DOCUMENTS = 5_000
MAX_LINES = 50_000

# Character classes whose proportions are used as line features. Unmatched characters count as symbols.
_CHAR_CLASS_PATTERNS = (
    r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]",
    r"[\p{Lu}\p{Lt}]",
    r"\p{N}",
    r"\s",
    r"[.,;:'\"()。、，-]",
    r"[!?]",
)
_SENTENCE_ENDS = tuple('.!?。"”')
_NUM_LINE_FEATURES = len(_CHAR_CLASS_PATTERNS) + 9
_TRAINING_CHAIN_LENGTH = 64
_SHORT_WORD_LENGTH = 3


@dataclass(frozen=True)
class QualityModel:
    """A ``crf`` over line features standardised with the training ``mean`` and ``scale``."""

    mean: np.ndarray
    scale: np.ndarray
    crf: ChainCrf

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_documents: int = MAX_DOCUMENTS,
        max_lines: int = MAX_LINES,
    ) -> QualityModel:
        """Train on ``labels``, where ``quality`` is 1 for a good ``doc_id`` and 0 for a bad one.

        Samples by hash up to ``max_documents`` labelled ids and up to ``max_lines`` of their lines. Null or invalid
        labels and ids with conflicting labels are ignored. With no training lines, the model gives every line a
        0.5 probability of being good.
        """
        valid_labels = labels.filter(
            col("doc_id").isNotNull() & col("quality").isin(0, 1)
        )
        consistent_labels = (
            valid_labels.groupBy("doc_id")
            .agg(avg("quality").alias("label"))
            .filter("label in (0, 1)")
        )
        sampled_labels = consistent_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
            max_documents
        )
        sample = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
        with_sort_key = sample.withColumn("order", xxhash64(document_key()))
        with_features = annotate(
            with_sort_key, _feature_lists, "lines array<array<double>>"
        )
        lines = with_features.select(
            "order", "label", posexplode("lines").alias("line", "features")
        )
        table = lines.orderBy("order", "line").limit(max_lines).toArrow()

        features = (
            table["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, _NUM_LINE_FEATURES)
        )
        scaler_input = features if len(features) else np.zeros((1, _NUM_LINE_FEATURES))
        mean = scaler_input.mean(axis=0)
        scale = np.maximum(scaler_input.std(axis=0), 0.01)
        bounds = np.append(
            np.arange(0, len(features), _TRAINING_CHAIN_LENGTH), len(features)
        )
        context_features = _with_context_features((features - mean) / scale, bounds)
        return cls(
            mean,
            scale,
            ChainCrf.fit(context_features, table["label"].to_numpy(), bounds),
        )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``line_scores`` (each non-blank line's probability of being good) and ``score`` (their length-weighted mean).

    Null, empty and blank texts have no lines and score 0. Rows are scored independently, without truncation.
    """

    def score_batch(texts: list[str]) -> tuple[np.ndarray, pa.Array]:
        features, lengths, bounds = _extract_line_features(texts)
        probs = model.crf.marginals(
            _with_context_features((features - model.mean) / model.scale, bounds),
            bounds,
        )
        weighted_sums = np.bincount(group_ids(bounds), probs * lengths, len(texts))
        return weighted_sums / np.maximum(
            group_sums(lengths, bounds), 1
        ), pa.ListArray.from_arrays(bounds, probs)

    return annotate(docs, score_batch, "score double, line_scores array<double>")


def _feature_lists(texts: list[str]) -> list[pa.Array]:
    features, _, bounds = _extract_line_features(texts)
    rows = pa.ListArray.from_arrays(
        np.arange(len(features) + 1) * _NUM_LINE_FEATURES, features.ravel()
    )
    return [pa.ListArray.from_arrays(bounds, rows)]


def _extract_line_features(
    texts: list[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features and length of each non-blank line, and the line offsets of each text."""
    lines_by_doc = [
        [line for line in map(str.strip, text.split("\n")) if line] for text in texts
    ]
    lines = [line for doc_lines in lines_by_doc for line in doc_lines]
    characters = Characters.of(lines)
    words = Words.of(lines, LETTER_OR_DIGIT)
    sizes = np.diff(characters.bounds)
    word_counts = np.diff(words.bounds)
    line_ids = group_ids(words.bounds)

    num_classes = len(_CHAR_CLASS_PATTERNS) + 1
    bin_ids = np.repeat(
        np.arange(len(lines)) * num_classes, sizes
    ) + _char_class_table().take(characters.codes[1:])
    class_counts = np.bincount(bin_ids, minlength=len(lines) * num_classes).reshape(
        -1, num_classes
    )
    word_keys = line_ids << 32 | (words.hashes >> np.uint64(32)).view(np.int64)
    is_repeat, is_adjacent_repeat = (
        np.diff(keys, prepend=-1) == 0 for keys in (np.sort(word_keys), word_keys)
    )
    word_stats = (
        is_repeat,
        is_adjacent_repeat,
        words.lengths <= _SHORT_WORD_LENGTH,
        words.lengths,
    )
    *word_ratios, avg_word_length = (
        group_sums(stat, words.bounds) / np.maximum(word_counts, 1)
        for stat in word_stats
    )
    features = np.column_stack(
        [
            np.sqrt(class_counts / sizes[:, None]),
            *word_ratios,
            np.log1p(avg_word_length),
            np.log(sizes),
            [line[0].isupper() for line in lines],
            [line.endswith(_SENTENCE_ENDS) for line in lines],
            np.log(
                [
                    count
                    for doc_lines in lines_by_doc
                    for count in map(Counter(doc_lines).get, doc_lines)
                ]
            ),
        ]
    )
    return (
        features,
        sizes - 1,
        group_bounds([len(doc_lines) for doc_lines in lines_by_doc]),
    )


def _with_context_features(features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Stack a bias term with the current, previous and next lines' features, clamping at sequence boundaries."""
    rows = np.arange(len(features))
    chain_ids = group_ids(bounds)
    prev_rows = np.maximum(rows - 1, bounds[chain_ids])
    next_rows = np.minimum(rows + 1, bounds[chain_ids + 1] - 1)
    return np.column_stack(
        [np.ones(len(features)), features, features[prev_rows], features[next_rows]]
    )


@cache
def _char_class_table() -> np.ndarray:
    return sum(
        character_class(pattern) * np.uint8(index)
        for index, pattern in enumerate(_CHAR_CLASS_PATTERNS, 1)
    )
