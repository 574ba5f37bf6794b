"""Tests for model accuracy on held-out weeks, absence of temporal leakage, and reproducibility."""

from __future__ import annotations

import random

import numpy as np
import pytest

from partpulse.jobs.snapshot import rebuild_with_click_log
from partpulse.models.outlook import (
    next_week_forecast,
    trend_persistence_model,
    underperformance_early_warning,
)
from partpulse.models.shapes import demand_shape_clusters, similar_demand_neighbours
from partpulse.models.traffic import (
    automated_traffic_scoring,
    trending_without_automated_traffic,
)
from tests.support import (
    add_file,
    date_of,
    connect_duckdb,
    timestamp_at,
    collect_rows,
    weekly_facts,
    write_warehouse,
)

HALF_YEAR = range(425, 451)
CRAWLER, REPEATER, KEEN_PERSON = -1, -2, -3


def area_under_curve(rows):
    positive, negative = (
        np.array([row[-1] for row in rows if row[-2] == label])
        for label in (True, False)
    )
    return np.mean(np.sign(positive[:, None] - negative) + 1) / 2


def write_warehouse_before(cutoff_week, source, root):
    """Write a warehouse with only the facts before ``cutoff_week``, reordered and split across two files."""
    facts = collect_rows(
        connect_duckdb(source)
        .sql(f"FROM mfr_part_aggr WHERE date_key < '{date_of(cutoff_week)}'")
        .to_arrow_table()
    )
    truncated_source = write_warehouse(root, mfr_part_aggr=facts[::2])
    add_file(truncated_source, "mfr_part_aggr", facts[1::2])
    return truncated_source


@pytest.mark.parametrize(
    "model",
    [next_week_forecast, trend_persistence_model, underperformance_early_warning],
)
def test_predictions_are_finite_on_edge_case_data(spark, awkward_and_large, model):
    predictions = np.array(
        [row[-1] for row in collect_rows(model(spark, awkward_and_large))]
    )
    assert np.isfinite(predictions).all()
    assert predictions.min() >= 0


def test_models_fall_back_to_baselines_without_training_data(spark, tmp_path):
    facts = weekly_facts("m", "p", dict.fromkeys(range(438, 451), 4) | {445: 9})
    source = write_warehouse(tmp_path, mfr_part_aggr=facts)
    assert [
        row[-1] for row in collect_rows(trend_persistence_model(spark, source))
    ] == [0.5]
    assert 2 < next_week_forecast(spark, source).first().forecast_clicks < 6
    assert collect_rows(demand_shape_clusters(spark, source)) == [
        ("m", "p", 57, 0, 0.0)
    ]


def test_approximate_neighbours_are_accurate_and_independent_of_shuffle_partitions(
    spark, tmp_path
):
    clicks = np.random.default_rng(0).poisson(5, (2_100, len(HALF_YEAR)))
    histories = [
        dict(zip(HALF_YEAR, part_clicks, strict=True))
        for part_clicks in clicks.tolist()
    ]
    facts = [
        row
        for part, history in enumerate(histories)
        for row in weekly_facts("m", str(part), history)
    ]
    source = write_warehouse(tmp_path, mfr_part_aggr=facts)
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", 7)
    other_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = collect_rows(similar_demand_neighbours(spark, source))
    assert rows == collect_rows(similar_demand_neighbours(other_session, source))
    ranked_correlations = -np.sort(-np.corrcoef(clicks))
    assert (
        np.mean(
            [row[5] >= ranked_correlations[int(row[1]), row[2]] - 0.05 for row in rows]
        )
        > 0.9
    )


def test_spike_before_lookback_window_does_not_affect_prediction(
    spark, sample, tmp_path
):
    history = {week: week % 7 for week in range(419, 445)} | {445: 30}
    source = write_warehouse_before(452, sample, tmp_path)
    facts = weekly_facts("twin", "plain", history) + weekly_facts(
        "twin", "spiked", history | {400: 5 * 10**9}
    )
    add_file(source, "mfr_part_aggr", facts)
    baseline, spiked = (
        trend_persistence_model(spark, source)
        .filter("mfr_name = 'twin' and week_ord = 446")
        .collect()
    )
    assert baseline.probability == spiked.probability


@pytest.fixture(scope="module")
def traffic(tmp_path_factory):
    """Write a synthetic click log with short human sessions, a crawler and a bot that repeatedly clicks one product."""
    rng, clicks = random.Random(0), []
    for visitor in [*range(200), *range(100), *[KEEN_PERSON] * 40, None]:
        hour, part = rng.uniform(0, 166), rng.randrange(500)
        for _ in range(rng.randint(1, 7)):
            hour, part = hour + rng.expovariate(40), rng.choice(
                [part, rng.randrange(500), rng.randrange(500)]
            )
            clicks.append((hour, visitor, str(part)))
    clicks += [(step / 2, CRAWLER, str(step)) for step in range(300)]
    clicks += [(9 + step / 3_600, REPEATER, "pushed") for step in range(30)]
    clicks += [(visitor, visitor, "liked") for visitor in range(30)]
    click_log = [
        (
            click_id,
            timestamp_at(date_of(452), hour),
            timestamp_at(date_of(452), hour),
            visitor,
            "m",
            part,
        )
        for click_id, (hour, visitor, part) in enumerate(clicks)
    ]
    facts = weekly_facts("m", "pushed", {450: 3}) + weekly_facts("m", "liked", {450: 3})
    return write_warehouse(
        tmp_path_factory.mktemp("traffic"),
        part_click_log=click_log + click_log[::4],
        mfr_part_aggr=facts,
    )


def test_scoring_distinguishes_bots_from_heavy_users(spark, traffic):
    visitors = {
        row.visitor_id: row
        for row in automated_traffic_scoring(spark, traffic).collect()
    }
    bots = {
        visitor_id: row.kind for visitor_id, row in visitors.items() if row.is_automated
    }
    assert bots == {CRAWLER: "crawler", REPEATER: "repeater"}
    assert visitors[KEEN_PERSON].clicks > 4 * visitors[REPEATER].clicks
    assert visitors[CRAWLER][1:4] == (300, 300, 150)


def test_bot_driven_trend_disappears_without_automated_traffic(spark, traffic):
    expected = [("m", "liked", 30, 0, 3, True), ("m", "pushed", 30, 30, 3, False)]
    assert collect_rows(trending_without_automated_traffic(spark, traffic)) == expected


def test_people_only_excludes_automated_clicks_from_reports(spark, traffic, output):
    tables = rebuild_with_click_log(
        spark, traffic, output, date_of(453), people_only=True
    )
    assert collect_rows(tables.read().select("part_number", "clicks_this_week")) == [
        ("liked", 30)
    ]
    human_filter = f"visitor_id IS NULL OR visitor_id NOT IN ({CRAWLER}, {REPEATER})"
    expected = (
        connect_duckdb(traffic)
        .sql(
            f"SELECT count(DISTINCT click_id) FROM part_click_log WHERE {human_filter}"
        )
        .fetchall()
    )
    assert (
        collect_rows(
            spark.read.parquet(f"{output}/click_log_facts").selectExpr("sum(clicks)")
        )
        == expected
    )
