"""Test task sizes and shuffle counts for queries that scan many days of facts."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from partpulse.commands import QUERIES
from partpulse.operators import partitions
from partpulse.session import get_shuffle_partitions
from partpulse.sources.schemas import FACTS
from partpulse.sources.warehouse import Warehouse
from tests.support import (
    SimulatedCrash,
    date_of,
    run_reference_sql,
    timestamp_at,
    explain_plan,
    collect_rows,
    weekly_facts,
    write_warehouse,
)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    facts = [
        row
        for part in range(20)
        for row in weekly_facts("m", str(part), {427: 1, 428: 1, 429: 5})
    ]
    facts += weekly_facts("m", "falling", dict.fromkeys(range(410, 426), 9) | {429: 1})
    corrections = [
        (
            correction_id,
            timestamp_at(date_of(440)),
            "upsert",
            date_of(429, 2),
            "m",
            part,
            clicks,
        )
        for correction_id, (part, clicks) in enumerate([("0", 6), ("falling", 2)])
    ]
    folder = tmp_path_factory.mktemp("tables") / "with spaces"
    return write_warehouse(
        folder, mfr_part_aggr=facts, mfr_part_corrections=corrections
    )


@pytest.fixture
def plans_of(spark, source, monkeypatch):
    """Return a function that captures the plan of every DataFrame a query checkpoints, writes or returns."""
    plans, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_write = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(explain_plan(df)) or original_checkpoint(df),
    )
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: plans.append(explain_plan(df)) or original_write(df)),
    )
    return (
        lambda query_name: plans.append(
            explain_plan(QUERIES[query_name](spark, source))
        )
        or plans
    )


@pytest.fixture
def assert_scanned_in_pieces(spark, awkward, monkeypatch, tmp_path):
    """Yield a function that checks a query's result and scan task count, with each task capped at 1/40 of the facts."""
    (facts_file,) = Path(awkward, f"{FACTS}.parquet").iterdir()
    monkeypatch.setattr(
        partitions, "SCANNED_BYTES_PER_TASK", facts_file.stat().st_size // 40
    )
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    def check_query(query_name):
        assert (
            collect_rows(QUERIES[query_name](spark, awkward))
            == run_reference_sql(awkward, query_name)
            != []
        )
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(tmp_path.name))
        stages = (
            tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
        )
        assert max(stage.numTasks for stage in stages if stage) >= 40
        assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None

    sc.setLocalProperty("spark.jobGroup.id", tmp_path.name)
    yield check_query
    sc.setLocalProperty("spark.jobGroup.id", None)


def fact_plan_operators(plans):
    (plan,) = (
        plan
        for plan in plans
        if "clicks:bigint" in plan and "correction_id:bigint" not in plan
    )
    return re.findall(r"^\(\d+\) (\w+)", plan, flags=re.MULTILINE)


def assert_repartitioned_once_before_aggregation(plans):
    operators = fact_plan_operators(plans)
    assert operators.count("Exchange") == 1
    assert operators.index("Exchange") < operators.index("HashAggregate")


def test_partition_count_scales_with_input_size(spark, source, monkeypatch):
    facts_df = Warehouse(spark, source).facts
    min_partitions = get_shuffle_partitions(spark)
    assert (
        partitions.estimate_num_partitions(facts_df)
        == partitions.estimate_num_partitions(spark.range(3))
        == min_partitions
    )
    monkeypatch.setattr(partitions, "STORED_BYTES_PER_TASK", 100)
    assignments = (
        partitions.spread_out(facts_df)
        .select("part_number", spark_partition_id().alias("task"))
        .collect()
    )
    assert len({row.task for row in assignments}) > min_partitions
    assert len(set(assignments)) == 21


def test_daily_restatement_shuffles_once_per_table_rewrite(plans_of):
    plans = plans_of("daily_report_restatement")
    for layout_column in ("historic_stdev_per_week:", "historic_std_dev:"):
        *_, staging_plan, publish_plan = (
            plan for plan in plans if layout_column in plan
        )
        assert (staging_plan.count(") Exchange"), publish_plan.count(") Exchange")) == (
            1,
            0,
        )
        assert "Join" not in staging_plan


def test_rolling_7d_clicks_repartitions_before_aggregation(plans_of):
    assert_repartitioned_once_before_aggregation(plans_of("rolling_7d_clicks"))


def test_daily_backfill_repartitions_before_aggregation(plans_of):
    assert_repartitioned_once_before_aggregation(plans_of("daily_backfill"))


def test_alerts_with_cooldown_repartitions_before_aggregation(plans_of):
    assert_repartitioned_once_before_aggregation(plans_of("alerts_with_cooldown"))


def test_daily_weekly_agreement_repartitions_before_aggregation(plans_of):
    assert_repartitioned_once_before_aggregation(plans_of("daily_weekly_agreement"))


def test_flagged_in_both_reports_repartitions_before_aggregation(plans_of):
    assert_repartitioned_once_before_aggregation(plans_of("flagged_in_both_reports"))


def test_daily_report_changes_repartitions_before_aggregation(plans_of):
    assert_repartitioned_once_before_aggregation(plans_of("daily_report_changes"))


def test_fact_quality_audit_shuffles_before_counting_duplicates(plans_of):
    operators = fact_plan_operators(plans_of("fact_quality_audit"))
    assert operators.index("Exchange") < operators.index("HashAggregate")


def test_weekly_restatement_does_not_shuffle_corrected_facts(plans_of):
    (plan,) = (
        plan for plan in plans_of("weekly_report_restatement") if "is_upsert" in plan
    )
    shuffle_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput (.*)", plan, flags=re.MULTILINE
    )
    assert shuffle_inputs and not any(
        re.search(r"\b(sum|old|new)#", columns) for columns in shuffle_inputs
    )


def test_repeated_rows_report_impact_repartitions_before_aggregation(plans_of):
    assert_repartitioned_once_before_aggregation(
        plans_of("repeated_rows_report_impact")
    )


def test_daily_history_catch_up_computes_statistics_outside_generators(plans_of):
    plans = "\n".join(plans_of("daily_history_catch_up"))
    generators = re.findall(r"^Arguments: inline\(.*", plans, flags=re.MULTILINE)
    assert generators and not any(
        "lambdafunction" in generator for generator in generators
    )


def test_late_rows_report_drift_repartitions_before_aggregation(plans_of):
    operators = fact_plan_operators(plans_of("late_rows_report_drift"))
    assert operators.index("Exchange") < operators.index("HashAggregate")


def test_weekly_close_aggregates_after_one_shuffle_that_scales_with_input_size(
    spark, source, plans_of, monkeypatch
):
    monkeypatch.setattr(partitions, "STORED_BYTES_PER_TASK", 400)
    (plan,) = (plan for plan in plans_of("weekly_close") if "is_upsert" in plan)
    shuffles = re.findall(
        r"^\(\d+\) Exchange\nInput (.*)\nArguments: hashpartitioning.*, (\d+)\)",
        plan,
        re.MULTILINE,
    )
    assert not any(re.search(r"\bsum#", columns) for columns, _ in shuffles)
    (num_partitions,) = {
        int(num_partitions)
        for columns, num_partitions in shuffles
        if "month#" in columns
    }
    assert (
        num_partitions
        > partitions.estimate_num_partitions(Warehouse(spark, source).facts)
        > get_shuffle_partitions(spark)
    )


@pytest.mark.parametrize(
    ("own", "applied"),
    [("1g", 2**24), ("134217728", 2**24), ("2MB", 2**21), ("500b", 500)],
)
def test_small_scans_caps_max_partition_bytes_and_restores_it(spark, own, applied):
    session = spark.newSession()
    session.conf.set(partitions.MAX_PARTITION_BYTES_CONF, own)
    with pytest.raises(SimulatedCrash), partitions.small_scans(session):
        assert session.conf.get(partitions.MAX_PARTITION_BYTES_CONF) == str(applied)
        raise SimulatedCrash
    assert session.conf.get(partitions.MAX_PARTITION_BYTES_CONF) == own


def test_checkpoint_is_skipped_for_small_input_files(spark, source):
    facts_df = Warehouse(spark, source).facts
    assert partitions.checkpoint_with_small_scans(facts_df) is facts_df
