"""Queries that run each operator with its default settings on all documents under ``source``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, lit, sha2, size, transform

from partpulse.llm.corpus import is_held_out, read_table
from partpulse.llm.decontamination import Decontaminator
from partpulse.llm.fingerprints import Fingerprinter, as_hex
from partpulse.llm.language_id import LanguageModel, identify_languages
from partpulse.llm.line_dedup import remove_repeated_lines
from partpulse.llm.line_quality import QualityModel, score_quality
from partpulse.llm.near_duplicates import NearDuplicates
from partpulse.llm.personal_data import BASE_KINDS, find_personal_data
from partpulse.llm.piece_dropout import encode
from partpulse.llm.piece_model import PieceModel
from partpulse.llm.sharding import Sharder, long_line_keys
from partpulse.llm.token_counts import PieceAutomaton, count_tokens

MIN_GOOD_SCORE = 0.3


def dropout_encodings(
    spark: SparkSession, source: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids with BPE dropout and flag whether the encoding is lossless."""
    encoded = encode(read_table(spark, source, "documents"), PieceModel(model_path))
    return encoded.select("doc_id", "token_ids", "n_tokens", "lossless")


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's primary language and language spans. Training excludes ``held_out`` documents."""
    docs = read_table(spark, source, "documents")
    predictions = identify_languages(
        docs, LanguageModel.fit(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "lang_spans"
    )


def word_piece_counts(
    spark: SparkSession, source: str, model_path: str | None = None
) -> DataFrame:
    """Count each document's words and subword tokens, using greedy longest-match tokenization."""
    counts = count_tokens(
        read_table(spark, source, "documents"),
        PieceAutomaton.from_sentencepiece(model_path),
    )
    return counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def personal_data_findings(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's PII without exposing values: counts and a digest for the base kinds, plus all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return find_personal_data(read_table(spark, source, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("pii_spans")).alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove long runs of previously seen lines and return each document's text and removed line numbers."""
    cleaned = remove_repeated_lines(read_table(spark, source, "documents"))
    return cleaned.select(
        "doc_id",
        "text",
        size("removed_lines").alias("n_removed_lines"),
        "removed_lines",
    )


def near_duplicate_classes(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, identified by the cluster's first document."""
    return (
        NearDuplicates()
        .classes(read_table(spark, source, "documents"))
        .select("doc_id", "class_id", "is_first")
    )


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's quality. Training excludes the labels of ``held_out`` documents."""
    docs = read_table(spark, source, "documents")
    labels = read_table(spark, source, "labels")
    scored = score_quality(docs, QualityModel.fit(docs, labels.filter(~is_held_out())))
    predicted = (col("score") >= MIN_GOOD_SCORE).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Check each document for benchmark contamination and list the matching benchmark items."""
    docs = read_table(spark, source, "documents")
    benchmark = read_table(spark, source, "benchmark")
    return (
        Decontaminator()
        .find_leaks(docs, benchmark)
        .select("doc_id", "contaminated", "leaks")
    )


def shard_manifest(spark: SparkSession, source: str) -> DataFrame:
    """Assign documents to 16 size-balanced shards, co-locating duplicates and documents that share paragraphs.

    ``law`` names the balancing metric. ``grown_shard`` is null because adding a shard requires a new plan.
    """
    manifest = Sharder().plan(read_table(spark, source, "documents"), long_line_keys())
    balance_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return manifest.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def document_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's fingerprint as a hex string."""
    fingerprinted = Fingerprinter().fingerprint(read_table(spark, source, "documents"))
    return fingerprinted.select("doc_id", as_hex("fingerprint").alias("fingerprint"))
