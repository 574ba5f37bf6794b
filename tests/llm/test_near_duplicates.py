from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit, xxhash64

from partpulse.llm.components import connected_components
from partpulse.llm.corpus import document_key, read_table
from partpulse.llm.lonely_shingles import singleton_shingle_weights
from partpulse.llm.near_duplicates import NearDuplicates
from partpulse.llm.prob_minhash import WeightedShingles
from partpulse.llm.queries import near_duplicate_classes
from partpulse.sinks.scratch import written
from tests.llm.support import (
    replace_random_words,
    collect_sorted,
    create_docs_with_ids,
    random_text,
    shingles,
    table,
)


def weights(text: str) -> dict[tuple, float]:
    return {
        shingle: 1 + math.log(count)
        for shingle, count in Counter(shingles(text)).items()
    }


def probability_jaccard(first: dict, second: dict) -> float:
    if first.keys().isdisjoint(second.keys()):
        return 0.0
    x, y = np.array(
        [(first.get(key, 0), second.get(key, 0)) for key in first | second]
    ).T
    shared_weight_counts = Counter((a, b) for a, b in zip(x, y, strict=True) if a and b)
    return sum(
        count / np.maximum(x / a, y / b).sum()
        for (a, b), count in shared_weight_counts.items()
    )


def brute_force_clusters(texts: list[str]) -> list[int]:
    vectors, clusters = [weights(text) for text in texts], list(range(len(texts)))
    shingle_sets = list(map(set, vectors))
    total_weights = [sum(vector.values()) for vector in vectors]
    for a, b in combinations(range(len(texts)), 2):
        # The fraction of a text's weight on shared shingles is an upper bound on the similarity.
        is_candidate = (
            sum(vectors[a][key] for key in shingle_sets[a] & shingle_sets[b])
            > 0.5 * total_weights[a]
        )
        if (
            is_candidate
            and clusters[a] != clusters[b]
            and probability_jaccard(vectors[a], vectors[b]) >= 0.8 - 1e-9
        ):
            low, high = sorted((clusters[a], clusters[b]))
            clusters = [
                low if cluster_id == high else cluster_id for cluster_id in clusters
            ]
    return clusters


def test_minhash_estimates_and_upper_bounds_are_consistent_with_exact_similarity():
    rng = random.Random(5)
    base = random_text(rng, 150)
    phrase = random_text(rng, 12)
    texts = [
        f"{base} {phrase}",
        base + f" {phrase}" * 30,
        replace_random_words(rng, base, 8),
        f"{phrase} " * 9,
        "",
        "one",
    ]
    weighted = WeightedShingles(texts, 5)
    signatures = weighted.signatures(4000)
    for a, b in combinations(range(len(texts)), 2):
        exact = probability_jaccard(weights(texts[a]), weights(texts[b]))
        assert weighted.similarity(a, b) == pytest.approx(exact)
        assert weighted.ceilings(a)[b] >= exact - 1e-9
        assert np.mean(signatures[a] == signatures[b]) == pytest.approx(exact, abs=0.03)
    assert (WeightedShingles(texts[2:3], 5).signatures(4000) == signatures[2]).all()


@pytest.mark.parametrize("block_bytes", [NearDuplicates.block_bytes, 50_000])
def test_clusters_match_brute_force_regardless_of_block_size(spark, block_bytes):
    rng = random.Random(6)
    base = random_text(rng, 150)
    passage = random_text(rng, 100)
    chain = [random_text(rng, 200)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 3))
    distant_variants = [replace_random_words(rng, base, 5) for _ in range(15)]
    texts = [
        *(replace_random_words(rng, base, rng.randint(0, 4)) for _ in range(60)),
        *distant_variants,
        *(replace_random_words(rng, text, 2) for text in distant_variants),
        *(f"{passage} {random_text(rng, rng.randint(5, 40))}" for _ in range(40)),
        *chain,
        *(random_text(rng, 50) for _ in range(20)),
    ]
    rng.shuffle(texts)
    rows = collect_sorted(
        NearDuplicates(block_bytes=block_bytes).classes(
            create_docs_with_ids(spark, texts)
        )
    )
    assert [row.class_id for row in rows] == brute_force_clusters(texts)
    assert all(row.is_first == (row.class_id == row.doc_id) for row in rows)


def test_large_cluster_scales_linearly_when_pivot_is_outlier(spark, monkeypatch):
    rng = random.Random(18)
    tile_row_counts = []
    original_link_tiles = NearDuplicates._link_tiles

    def spy_link_tiles(self, neighbours, tiles, candidates):
        tile_row_counts.append(neighbours.select(explode(tiles)).count())
        return original_link_tiles(self, neighbours, tiles, candidates)

    monkeypatch.setattr(NearDuplicates, "_link_tiles", spy_link_tiles)
    base = random_text(rng, 300)
    cluster_rows = [(doc_id, f"{base} own{doc_id}") for doc_id in range(600)]
    # Give the outlier the ID with the smallest hash in a large range, making it the pivot of all its buckets.
    outliers_df = spark.range(1000, 100_000).select(
        col("id").alias("doc_id"),
        lit(replace_random_words(rng, base, 10)).alias("text"),
    )
    outlier = outliers_df.orderBy(xxhash64(document_key())).first()
    rows = collect_sorted(
        NearDuplicates(block_bytes=200_000).classes(
            table(spark, [*cluster_rows, tuple(outlier)])
        )
    )
    assert [row.class_id for row in rows] == [0] * len(cluster_rows) + [outlier.doc_id]
    assert sum(tile_row_counts) < 5 * len(cluster_rows)


def test_singleton_shingle_weights_match_brute_force(spark):
    rng = random.Random(17)
    template = random_text(rng, 40)
    texts = [
        f"{template} {random_text(rng, length)} " * rng.randint(1, 2)
        for length in range(60)
    ] + [template, "", "a b"]
    vectors = [weights(text) for text in texts]
    doc_freq = Counter(shingle for vector in vectors for shingle in vector)
    expected = [
        sum(vector[key] for key in vector if doc_freq[key] == 1) / sum(vector.values())
        for vector in vectors
    ]
    actual = dict(
        singleton_shingle_weights(
            create_docs_with_ids(spark, texts).toDF("member", "text"), 5
        ).collect()
    )
    assert [actual.get(member, 0) for member in range(len(texts))] == pytest.approx(
        expected
    )


def test_deduplicate_keeps_one_row_per_cluster(spark):
    tokens = [f"w{n}" for n in range(14)]
    rows = [
        (None, "One  two"),
        (3, "one two"),
        (3, "one two"),
        (3, "other"),
        (4, None),
        (5, ""),
        (None, "alone"),
    ]
    # Document 6 has ten shingles. Document 7 has eight of them and document 8 has seven, five shared with document 7.
    rows += [
        (6, " ".join(tokens)),
        (7, " ".join(tokens[:12])),
        (8, " ".join(tokens[3:])),
    ]
    rows += [(n, "very many copies") for n in range(10, 1000)]
    deduplicated = sorted(
        map(tuple, NearDuplicates().deduplicate(table(spark, rows)).collect()), key=str
    )
    assert deduplicated == sorted([rows[n] for n in (1, 3, 4, 6, 7, 9, 10)], key=str)


def test_connected_components_on_shuffled_path_and_star_with_max_id_hub(spark):
    path = random.Random(7).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in pairwise(path)] + [
        (2000, leaf) for leaf in range(1000, 1600)
    ]
    actual = dict(
        connected_components(
            table(spark, edges * 2, "node long, parent long"), written
        ).collect()
    )
    assert actual == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(1001, 1600), 2000], 1000
    )


def test_sample_clusters_match_brute_force(spark, sample):
    docs = collect_sorted(read_table(spark, sample, "documents"))
    expected = [
        docs[root_index].doc_id
        for root_index in brute_force_clusters([row.text for row in docs])
    ]
    assert [
        row.class_id for row in collect_sorted(near_duplicate_classes(spark, sample))
    ] == expected
