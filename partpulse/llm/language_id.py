"""Language identification with support for mixed-language text.

A word's candidate languages are limited to those that use its script. Each candidate is scored by naive Bayes over
character unigrams and trigrams. Viterbi decoding then labels the words to maximize the total score, with a penalty
for every language switch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from partpulse.llm.batches import annotate, chunks, prepare_workers
from partpulse.llm.corpus import decodable_text
from partpulse.llm.viterbi import viterbi_decode
from partpulse.llm.words import Characters, character_class, group_sums
from partpulse.sinks.scratch import eager_checkpoint

UNDETERMINED = "und"
SWITCH_PENALTY = 25.0
MAX_LANGUAGES = 256
# Recognized Unicode scripts. Letters from all other scripts are grouped into one fallback script.
SCRIPTS = (
    "Latin Greek Cyrillic Armenian Hebrew Arabic Devanagari Bengali Gurmukhi Gujarati Tamil Telugu Kannada "
    "Malayalam Sinhala Thai Lao Tibetan Myanmar Georgian Hangul Ethiopic Khmer Hiragana Katakana Han"
).split()
# A language is considered to use a script if it accounts for at least this fraction of the language's letters.
MIN_SCRIPT_SHARE = 0.02

_NO_LETTER = 0
_OTHER_SCRIPT = len(SCRIPTS) + 1
_MARK = len(SCRIPTS) + 2
_GRAM_BITS = 16
_NUM_GRAM_BUCKETS = 2**_GRAM_BITS
_NUM_FEATURES = _NUM_GRAM_BUCKETS + _MARK
# Fixed-point scale for natural log-likelihoods. Scores are stored as integers so that sums are exact.
_SCALE = 64
_EXCLUDED_SCORE = -(2**29)
_OUTPUT_SCHEMA = "lang_pred string, score double, lang_spans array<struct<lang: string, start: long, end: long>>"


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with hashed n-gram ``weights`` and a script mask, ``uses``, each with one row per language."""

    languages: Sequence[str]
    weights: np.ndarray
    uses: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, max_languages: int = MAX_LANGUAGES) -> LanguageModel:
        """Fit the model on n-gram counts from rows that have a ``text`` and a ``lang`` other than ``und``.

        Counts are pre-aggregated within each task before the shuffle. The model has a fixed size per language.
        Raises ``ValueError`` if there are more than ``max_languages`` languages.
        """
        prepare_workers(docs.sparkSession)
        labelled = docs.filter(col("lang") != UNDETERMINED).select(
            decodable_text(), "lang"
        )
        partial_counts = labelled.mapInArrow(
            _feature_counts, "lang string, feature long, count long"
        )
        totals = eager_checkpoint(
            partial_counts.groupBy("lang", "feature").agg(F.sum("count").alias("count"))
        )
        languages = sorted(
            row.lang for row in totals.select("lang").distinct().take(max_languages + 1)
        )
        if len(languages) > max_languages:
            raise ValueError(f"the documents have more than {max_languages} languages")
        table = totals.toArrow()
        counts = np.zeros((len(languages), _NUM_FEATURES))
        rows = pc.index_in(table["lang"], pa.array(languages, pa.string())).to_numpy()
        counts[rows, table["feature"].to_numpy()] = table["count"].to_numpy()
        ngrams, scripts = (
            part / part.sum(axis=1, keepdims=True)
            for part in np.hsplit(counts, [_NUM_GRAM_BUCKETS])
        )
        # An n-gram unseen in every language must score the same for all of them, regardless of training data size.
        smoothed = (
            ngrams
            + 0.01 * ngrams.sum(axis=0) / max(len(languages), 1)
            + 0.01 / _NUM_GRAM_BUCKETS
        )
        return cls(
            languages,
            np.rint(np.log(smoothed) * _SCALE).astype(np.int16),
            scripts >= MIN_SCRIPT_SHARE,
        )

    def word_scores(
        self, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and scores of each same-script run of letters, relative to its best language.

        The score matrix has one row per language plus a final row for ``und``, which is the only candidate for
        scripts that no language uses.
        """
        scripts = _detect_scripts(code_points)
        bounds = np.flatnonzero(scripts[1:] != scripts[:-1]) + 1
        starts = bounds[scripts[bounds] != _NO_LETTER]
        ends = bounds[scripts[bounds - 1] != _NO_LETTER]
        unigrams, trigrams = _hash_ngrams(code_points, scripts)
        word_offsets = np.cumsum(ends - starts) - (ends - starts)
        scores = np.zeros((len(self.languages) + 1, len(starts)), np.int64)
        for row, weights in enumerate(self.weights):
            scores[row] = np.add.reduceat(
                weights.take(unigrams) + weights.take(trigrams),
                word_offsets,
                dtype=np.int64,
            )
        is_candidate = np.vstack([self.uses, ~self.uses.any(axis=0)]).take(
            scripts[starts], axis=1
        )
        scores = np.where(is_candidate, scores, -(2**62))
        return (
            starts,
            ends,
            np.maximum(scores - scores.max(axis=0), _EXCLUDED_SCORE).astype(np.int32),
        )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Add ``lang_spans`` (code point offsets), ``lang_pred`` (the language with the most letters) and its ``score``.

    The score is the language's fraction of the letters times its probability given its words. Ties are broken
    alphabetically. A text in scripts that no language uses gets ``und`` spans and score 0. Null texts and texts
    without letters are labelled ``und`` with score 0, as is every text if the model is empty. Texts are never
    truncated, and each row is processed independently. ``switch_penalty`` is in natural log-likelihood units.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    penalty = round(switch_penalty * _SCALE)
    if not 0 < penalty < -_EXCLUDED_SCORE:
        raise ValueError(f"the switching penalty {switch_penalty} is out of range")
    return annotate(
        docs,
        lambda texts: _predict_languages(texts, model_bc.value, penalty),
        _OUTPUT_SCHEMA,
    )


def _predict_languages(
    texts: list[str], model: LanguageModel, penalty: int
) -> tuple[np.ndarray, np.ndarray, list]:
    characters = Characters.of(texts)
    starts, ends, scores = model.word_scores(characters.codes)
    labels = np.array([*model.languages, UNDETERMINED], object)
    text_ids, states, bounds = viterbi_decode(
        scores, np.searchsorted(starts, characters.bounds), penalty
    )

    spans = [[] for _ in texts]
    span_offsets = (
        np.array([starts[bounds[:-1]], ends[bounds[1:] - 1]])
        - characters.bounds[text_ids]
    )
    for text_id, *span in zip(text_ids, labels[states], *span_offsets, strict=True):
        spans[text_id].append(tuple(span))
    if not model.languages:
        return np.full(len(texts), UNDETERMINED), np.zeros(len(texts)), spans

    letter_counts = np.zeros((len(texts), len(labels)))
    np.add.at(letter_counts, (text_ids, states), group_sums(ends - starts, bounds))
    top_lang = letter_counts[:, :-1].argmax(axis=1)
    total_letters = letter_counts.sum(axis=1)
    is_top = states == top_lang[text_ids]
    logits = np.zeros(letter_counts.shape)
    np.add.at(
        logits,
        text_ids[is_top],
        np.add.reduceat(scores, bounds[:-1], axis=1, dtype=np.int64).T[is_top],
    )
    # Each letter was counted four times: once as a unigram and in three trigrams.
    odds = np.exp((logits - logits.max(axis=1, keepdims=True)) / (4 * _SCALE))
    rows = np.arange(len(texts))
    score = (
        letter_counts[rows, top_lang]
        / np.maximum(total_letters, 1)
        * odds[rows, top_lang]
        / odds.sum(axis=1)
    )
    return labels[np.where(total_letters > 0, top_lang, -1)], score, spans


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counts = totals.setdefault(
                language.as_py(), np.zeros(_NUM_FEATURES, np.int64)
            )
            for rows in chunks(texts):
                code_points = Characters.of(texts[rows].to_pylist()).codes
                scripts = _detect_scripts(code_points)
                for ngrams in _hash_ngrams(code_points, scripts):
                    counts[:_NUM_GRAM_BUCKETS] += np.bincount(
                        ngrams, minlength=_NUM_GRAM_BUCKETS
                    )
                counts[_NUM_GRAM_BUCKETS + 1 :] += np.bincount(
                    scripts, minlength=_MARK
                )[1:]
            if len(totals) > MAX_LANGUAGES:
                yield from _flush_counts(totals)
    yield from _flush_counts(totals)


def _flush_counts(totals: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    while totals:
        language, counts = totals.popitem()
        if (features := np.flatnonzero(counts)).size:
            yield pa.record_batch(
                {
                    "lang": [language] * len(features),
                    "feature": features,
                    "count": counts[features],
                }
            )


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables that map each code point to its script and its lowercase form."""
    is_letter = character_class(r"\p{L}")
    scripts = np.where(is_letter, _OTHER_SCRIPT, _NO_LETTER).astype(np.uint8)
    for script_id, name in enumerate(SCRIPTS, 1):
        scripts[is_letter & character_class(rf"\p{{Script={name}}}")] = script_id
    scripts[character_class(r"\p{M}")] = _MARK
    lowercase = np.arange(len(scripts), dtype=np.uint32)
    uppercase = np.flatnonzero(character_class(r"\p{Lu}"))
    lowercase[uppercase] = [ord(chr(code_point).lower()[0]) for code_point in uppercase]
    return scripts, lowercase


def _detect_scripts(code_points: np.ndarray) -> np.ndarray:
    """Return the script of each character. Combining marks inherit the script of their base character."""
    scripts = _character_tables()[0].take(code_points)
    if (is_mark := scripts == _MARK).any():
        scripts = scripts[
            np.maximum.accumulate(np.where(is_mark, 0, np.arange(len(scripts))))
        ]
    return scripts


def _hash_ngrams(
    code_points: np.ndarray, scripts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unigram hash and centred trigram hash of each letter, encoding word boundaries as 0."""
    multiplier = np.uint32(0x9E3779B1)
    shift = np.uint32(32 - _GRAM_BITS)
    is_letter = scripts != _NO_LETTER
    unigrams = _character_tables()[1].take(code_points) * is_letter * multiplier
    unigrams ^= unigrams >> np.uint32(15)
    trigrams = (
        (unigrams[:-2] * multiplier + unigrams[1:-1]) * multiplier + unigrams[2:]
    ) * multiplier
    centres = np.flatnonzero(is_letter[1:-1])
    return tuple(
        (ngrams.take(centres) >> shift).astype(np.intp)
        for ngrams in (unigrams[1:-1], trigrams)
    )
