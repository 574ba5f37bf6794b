"""Test operators and statistics against brute-force implementations, using multi-partition inputs."""

from __future__ import annotations

import decimal
import math
import random
from collections import Counter
from decimal import Decimal
from fractions import Fraction
from functools import partial
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, spark_partition_id

from partpulse.functions.statistics import (
    poisson_at_least,
    rounded_share,
    with_baseline,
)
from partpulse.operators import chains
from partpulse.operators.chains import resolve_chains
from partpulse.operators.groups import with_group_totals
from partpulse.operators.joins import compute_key_salts, narrow_to, salted_join
from partpulse.operators.near_matches import join_within_one_edit
from partpulse.operators.neighbours import nearest_neighbours
from partpulse.operators.ordering import Ordering
from partpulse.operators.segmentation import segment_bounds
from partpulse.session import temporary_defaults
from tests import brute_force
from tests.support import create_dataframe, sort_rows, collect_rows


@pytest.fixture
def rng():
    return random.Random(0)


def test_baseline_mean_and_stdev_are_exact_at_every_magnitude(spark, rng):
    histories = [[], [7], [0, 0], [1] + [0] * 31, [-1] + [0] * 31]
    for digits, size in product(range(1, 18), [2, 3, 7, 25, 26] * 4):
        low = rng.choice([-(10**digits), 0, 10**digits - 3])
        histories.append([rng.randint(low, 10**digits) for _ in range(size)])
    max_long = 2**63 - 1
    histories += [
        [max_long] * 26,
        [max_long, -max_long] * 13,
        [max_long, max_long - 1, max_long],
        [2 * 10**18] + [1] * 25,
    ]
    histories += [
        [rng.randint(low, max_long) for _ in range(26)]
        for low in (-max_long, 0, max_long - 5_000) * 20
    ]
    baselines_df = with_baseline(
        create_dataframe(spark, "weeks array<bigint>", zip(histories)), col("weeks")
    )
    with decimal.localcontext(prec=80, rounding=decimal.ROUND_HALF_UP):
        for weeks, mean, stdev in baselines_df.select(
            "weeks", "historic_mean", "historic_stdev"
        ).collect():
            scaled_variance = len(weeks) * sum(x * x for x in weeks) - sum(weeks) ** 2
            scaled_stats = Decimal(sum(weeks)), Decimal(scaled_variance).sqrt()
            expected = [
                (value / len(weeks)).quantize(Decimal("0.0001")) if weeks else None
                for value in scaled_stats
            ]
            assert [mean, stdev] == expected


def test_rounded_share_rounds_half_up_and_handles_large_operands(spark):
    cases = {
        (1, 20_000): "0.0001",
        (1, 20_001): "0",
        (3, 3): "1",
        (0, 0): None,
        (10**36, 3 * 10**36): "0.3333",
    }
    operands_df = create_dataframe(spark, "part decimal(38), whole decimal(38)", cases)
    for part, whole, share in operands_df.select(
        "*", rounded_share(col("part"), col("whole"))
    ).collect():
        assert share == (cases[part, whole] and Decimal(cases[part, whole]))


def test_poisson_upper_tail_matches_reference_values(spark):
    cases = list(product([-1, 0, 1, 2, 30, 900, 1_100], [0.04, 2.5, 1_000.0]))
    tail = poisson_at_least(col("count"), col("mean"))
    for count, mean, probability in (
        create_dataframe(spark, "count bigint, mean double", cases)
        .select("*", tail)
        .collect()
    ):
        assert probability == pytest.approx(
            brute_force.poisson_upper_tail(count, mean), rel=1e-9, abs=1e-200
        )
    one_stdev_above_df = create_dataframe(
        spark, "count bigint, mean double", [(10**10 + 10**5, 1e10)]
    )
    assert one_stdev_above_df.select(tail).first()[0] == pytest.approx(
        math.erfc(0.5**0.5) / 2, rel=1e-3
    )


@pytest.mark.parametrize("group", [[], ["name"]])
def test_running_aggregates_match_window_functions(spark, rng, group):
    names = ["hot"] * 40 + list("abcxyz")
    rows = [
        (rng.choice(names), rng.randint(0, 9), key, rng.randint(-5, 99))
        for key in range(500)
    ]
    df = create_dataframe(spark, "name string, score int, key int, value bigint", rows)
    ordering = Ordering(by=[-col("score"), "key"], group=group)
    with temporary_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        blocks_df = ordering.in_blocks(df)
    assert blocks_df.filter("name = 'hot'").select("block").distinct().count() > 2
    running_sum_df = ordering.with_running_sums(blocks_df, sum=col("value"))
    suffix_min_df = ordering.with_least_from_here(running_sum_df, "least", col("value"))
    actual = ordering.with_previous(suffix_min_df, "previous", col("value"))

    group_window = Window.partitionBy(*group)
    expected = df.select(
        "key",
        F.sum("value").over(group_window.orderBy(desc("score"), "key")),
        F.sum("value").over(group_window),
        F.min("value").over(group_window.orderBy("score", desc("key"))),
        lag("value").over(group_window.orderBy(desc("score"), "key")),
    )
    assert collect_rows(
        actual.select("key", "sum", "sum_total", "least", "previous")
    ) == collect_rows(expected)


@pytest.mark.parametrize("small", [0, 60, 200])
def test_group_totals_match_for_broadcast_and_window_strategies(spark, rng, small):
    rows = [
        (rng.choice([1, 1, 1, 2, 3, None]), key, rng.randint(0, 9))
        for key in range(200)
    ]
    totals = Counter()
    for group, _, value in rows:
        totals[group] += value
    actual = with_group_totals(
        create_dataframe(spark, "group int, key int, value int", rows),
        "group",
        small,
        total="value",
    )
    assert collect_rows(actual) == sort_rows(
        (*row, row[0] and totals[row[0]]) for row in rows
    )


def test_narrow_to_with_small_filter_has_no_false_negatives_and_few_false_positives(
    spark,
):
    df = create_dataframe(spark, "name string", zip(["a", "b", None]))
    keys_df = create_dataframe(spark, "name string", zip(["a", None]))
    assert collect_rows(narrow_to(df, keys_df)) == [("a",), (None,)]
    large_df = spark.range(50_000).selectExpr(
        "repeat(string(id), 20) as name", "id % 10 = 0 as is_wanted"
    )
    filtered_df = narrow_to(
        large_df, large_df.filter("is_wanted").select("name"), words=1_024
    )
    counts_by_match = dict(filtered_df.groupBy("is_wanted").count().collect())
    assert counts_by_match[True] == 5_000 and counts_by_match[False] < 1_000


def test_salted_join_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(9_000).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id, 1)) as key"
    )
    lookup_df = spark.range(5_000).selectExpr("id as key", "id + 1 as value")
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with temporary_defaults(spark, conf):
        joined_df = salted_join(
            skewed_df,
            lookup_df,
            "key",
            compute_key_salts(skewed_df.groupBy("key").count(), "key"),
            "left",
        )
        assert (
            joined_df.select("key", spark_partition_id())
            .filter("key = 0")
            .distinct()
            .count()
            > 1
        )
        assert collect_rows(joined_df) == collect_rows(
            skewed_df.join(lookup_df, "key", "left")
        )


def test_resolve_chains_handles_long_chains_merges_and_cycles(spark, rng):
    chain = rng.sample(range(1_000, 2_000), 300)
    cycle = rng.sample(range(3_000, 4_000), 37)
    links = dict(zip(chain, [*chain[1:], None], strict=True)) | dict(
        zip(cycle, [*cycle[1:], cycle[0]], strict=True)
    )
    links |= {key: key + 1 for key in range(-60, -1)} | {
        -1: cycle[5],
        500: 500,
        501: 999,
    }
    links |= {key: rng.choice([None, chain[7], *range(210)]) for key in range(200)}
    actual = resolve_chains(
        create_dataframe(spark, "key bigint, link bigint", links.items()), "key", "link"
    )
    assert collect_rows(actual) == sort_rows(
        (key, *brute_force.follow(links, key)) for key in links
    )


def test_resolve_chains_distributes_hot_successor_across_partitions_without_aqe_skew_join(
    spark, monkeypatch, request
):
    partition_counts = []
    original_extend = chains._extend

    def spy_extend(walks_df, lookup_df):
        extended_df = original_extend(walks_df, lookup_df)
        partition_counts.append(
            extended_df.select("last_id", spark_partition_id())
            .filter("last_id = 1")
            .distinct()
            .count()
        )
        return extended_df

    monkeypatch.setattr(chains, "_extend", spy_extend)
    # Use Spark's default partition count. With only four partitions, all salts could hash to the same one.
    conf_key = "spark.sql.shuffle.partitions"
    request.addfinalizer(partial(spark.conf.set, conf_key, spark.conf.get(conf_key)))
    spark.conf.set(conf_key, 200)
    nodes_df = spark.range(9_000).selectExpr(
        "id as key", "if(id % 3 = 0, 1L, null) as link"
    )
    aqe_overrides = {
        f"spark.sql.adaptive.{feature}.enabled": False
        for feature in ("skewJoin", "coalescePartitions")
    }
    with temporary_defaults(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1, **aqe_overrides}
    ):
        assert (
            resolve_chains(nodes_df, "key", "link")
            .filter("end_id = 1 and hops = 1")
            .count()
            == 3_000
        )
    assert partition_counts[0] >= 10


def test_fuzzy_join_returns_exactly_the_pairs_within_edit_distance_one(spark, rng):
    def generate_names():
        return {
            tuple("".join(rng.choices("aé𝒫", k=rng.randint(0, 3))) for _ in range(2))
            for _ in range(150)
        }

    probes = generate_names() | {("m", "x" * 60_000)}
    entries = generate_names() | {("m", "x" * 30_000 + "y" + "x" * 30_000)}
    actual = join_within_one_edit(
        create_dataframe(spark, "first string, second string", probes),
        create_dataframe(
            spark,
            "first string, second string, entry array<string>",
            [(*entry, entry) for entry in entries],
        ),
        ["first", "second"],
    )
    distances = (
        (*probe, list(entry), brute_force.capped_edit_distance(probe, entry))
        for probe, entry in product(probes, entries)
    )
    assert collect_rows(actual) == sort_rows(row for row in distances if row[-1] <= 1)


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(-2, 3), min_size=1, max_size=65),
    st.sampled_from([1, 400, 10**12]),
)
def test_segment_bounds_match_exact_binary_segmentation(levels, scale):
    values = [level * scale for level in levels]
    min_gain = Fraction(15, 100)
    bounds = np.flatnonzero(segment_bounds(np.array([values]), 4, min_gain)[0])
    assert bounds.tolist() == [
        0,
        *brute_force.find_change_points(values, 4, min_gain),
        len(values),
    ]


@pytest.mark.parametrize(
    ("count", "least_share"), [(0, 1), (1, 1), (3, 1), (120, 1), (3_000, 0.9)]
)
def test_nearest_neighbours_approximate_exact_search_with_many_duplicate_vectors(
    spark, count, least_share
):
    vectors = np.random.default_rng(0).normal(size=(count, 12))
    vectors[::3] = 1
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors_df = create_dataframe(
        spark, "id bigint, vector array<double>", enumerate(vectors.tolist())
    )
    neighbours = nearest_neighbours(vectors_df, 5, block_rows=64).collect()

    similarity = vectors @ vectors.T
    np.fill_diagonal(similarity, -np.inf)
    sorted_similarity = -np.sort(-similarity, axis=1)
    assert (
        len({(row.id, row.neighbour_id) for row in neighbours})
        == len(neighbours)
        == count * min(5, count - 1)
    )
    assert all(
        math.isclose(row.similarity, similarity[row.id, row.neighbour_id])
        for row in neighbours
    )
    assert sum(
        row.similarity >= sorted_similarity[row.id, row.rank - 1] - 0.05
        for row in neighbours
    ) >= least_share * len(neighbours)
