from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

from pyspark.sql.functions import expr, lit

from partpulse.llm.corpus import read_table
from partpulse.llm.queries import shard_manifest
from partpulse.llm.sharding import Sharder, long_line_keys, write_shards
from partpulse.sinks import scratch
from tests.llm.support import collect_sorted, create_docs_with_ids, random_text, table
from tests.support import explain_plan


def checked_shard_sizes(rows) -> list[int]:
    """Assert that each shard's slots are contiguous from zero and return the shard sizes in bytes."""
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return [sum(row.size for row in shards[shard]) for shard in range(len(shards))]


def test_propagation_colocates_linked_documents_and_keeps_shards_balanced(spark):
    rng = random.Random(15)
    paragraphs = [random_text(rng, 60) for _ in range(60)]
    linked_texts = [
        f"{paragraph}\n{random_text(rng, 20)}"
        for paragraph in paragraphs
        for _ in range(5)
    ]
    docs = create_docs_with_ids(
        spark,
        [*linked_texts, *(random_text(rng, rng.randint(5, 150)) for _ in range(900))],
    )
    split_group_counts = []
    for passes in (0, Sharder.passes):
        rows = collect_sorted(Sharder(4, passes).plan(docs, long_line_keys()))
        assert max(checked_shard_sizes(rows)) < 1.01 * min(checked_shard_sizes(rows))
        split_group_counts.append(
            sum(
                len({row.shard for row in rows[i : i + 5]}) > 1
                for i in range(0, len(linked_texts), 5)
            )
        )
    assert split_group_counts[0] > 55 and split_group_counts[1] < 10


def test_oversized_hot_key_and_duplicate_groups_are_split_across_shards(spark):
    docs = create_docs_with_ids(
        spark, ["the same text"] * 1000 + [f"own text {n:04}" for n in range(2000)]
    )
    manifest = Sharder(8).plan(docs, expr("array(if(doc_id >= 2000, 'hub', null))"))
    sizes = checked_shard_sizes(manifest.collect())
    assert len(sizes) == 8 and max(sizes) < 1.05 * min(sizes)


def test_edge_case_rows_are_assigned_to_shards_and_written(spark, output):
    rows = [
        (1, None),
        (2, ""),
        (None, "é"),
        (3, "twice"),
        (3, "twice"),
        (3, "other"),
        (4, "x" * 100_000),
    ]
    docs = table(spark, rows).withColumn("unit", lit("kept"))
    manifest = Sharder(3, passes=1).plan(docs, lit(None).cast("array<string>"))
    expected = Counter(
        (doc_id, len(encoded := (text or "").encode()) + 1, zlib.crc32(encoded))
        for doc_id, text in rows
    )
    assert (
        Counter((row.doc_id, row.size, row.text_crc32) for row in manifest.collect())
        == expected
    )
    write_shards(docs, manifest, output)
    stored_df = spark.read.parquet(output).where("unit = 'kept'")
    assert Counter(stored_df.select("doc_id", "shard").collect()) == Counter(
        manifest.select("doc_id", "shard").collect()
    )


def test_empty_input_yields_empty_manifest_and_plans_have_no_python_udfs(
    spark, monkeypatch
):
    plans, original_store = [], scratch._stored_in
    monkeypatch.setattr(
        scratch,
        "_stored_in",
        lambda folder, df: plans.append(explain_plan(df)) or original_store(folder, df),
    )
    manifest = Sharder(passes=1).plan(
        spark.range(0).selectExpr("id as doc_id", "string(id) as text"),
        long_line_keys(),
    )
    assert manifest.count() == 0
    assert plans and not re.search(
        "Python|Arrow|Pandas", " ".join([*plans, explain_plan(manifest)])
    )


def test_sample_shards_are_balanced_and_colocate_duplicate_texts(spark, sample):
    docs = read_table(spark, sample, "documents")
    rows = shard_manifest(spark, sample).join(docs, "doc_id").collect()
    sizes = checked_shard_sizes(rows)
    assert (
        len(rows) == docs.count()
        and len(sizes) == 16
        and max(sizes) < 1.05 * min(sizes)
    )
    assert len({(row.text, row.shard) for row in rows}) == len(
        {row.text for row in rows}
    )
