"""From raw documents to training tokens: filter by language, deduplicate, decontaminate and encode.

Run it as ``python corpus_pipeline.py SOURCE OUTPUT``, or with ``spark-submit``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct

from partpulse.llm.corpus import read_table
from partpulse.llm.decontamination import Decontaminator
from partpulse.llm.language_id import LanguageModel, identify_languages
from partpulse.llm.line_dedup import remove_repeated_lines
from partpulse.llm.near_duplicates import NearDuplicates
from partpulse.llm.piece_dropout import encode
from partpulse.llm.piece_model import PieceModel
from partpulse.session import build_session
from partpulse.sinks.scratch import scratch_tables, written

MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written mostly in a known language, using a model fitted on their ``lang`` column.

    A null ``lang`` only excludes a document from training. Documents whose text is null or has no letters are
    dropped. If no document has a language label, all remaining documents are kept.
    """
    model = LanguageModel.fit(docs)
    language_filter = (
        col("score") >= MIN_LANGUAGE_SCORE
        if model.languages
        else size("lang_spans") > 0
    )
    return (
        identify_languages(_wrap_input_rows(docs), model)
        .filter(language_filter)
        .select("given.*")
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long runs of previously seen lines, drop documents left blank as a result, and recompute ``n_chars``."""
    deduplicated = remove_repeated_lines(_wrap_input_rows(docs))
    retained = deduplicated.filter(
        (size("removed_lines") == 0) | col("text").rlike(r"\S")
    )
    restored = retained.select(
        col("given").withField("text", col("text")).alias("given")
    ).select("given.*")
    return restored.withColumn("n_chars", length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each near-duplicate cluster. Identical rows are deduplicated too."""
    return NearDuplicates().deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts never match.

    The latent space used for the search is fitted on every passage of all documents that reach this stage.
    """
    return Decontaminator().remove_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def encode_with_dropout(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``lossless`` (whether decoding reproduces the text)."""
    return encode(docs, PieceModel()).drop("text")


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", cut_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode_with_dropout),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each result is written to the shared folder and read back."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with scratch_tables(spark) as materialize:
        for stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return written(final_stage(spark, docs, sf_dir))


def _wrap_input_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the full row in ``given``, so output columns cannot overwrite it."""
    return docs.select("doc_id", "text", struct("*").alias("given"))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
