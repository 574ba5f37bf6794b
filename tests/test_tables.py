"""Test table sinks and scratch storage."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from partpulse.folders import Folder
from partpulse.sinks import scratch, tables
from partpulse.sinks.tables import PartitionedTable, VersionedTable
from tests.support import (
    SimulatedCrash,
    create_dataframe,
    explain_plan,
    collect_rows,
    stopping_at,
)

SCHEMA = "week_ord int, name string, clicks bigint"
KEYS = ["week_ord", "name"]


@pytest.fixture
def table(spark, output):
    table = PartitionedTable(Folder(spark, output), SCHEMA, "week_ord")
    table.replace(
        create_dataframe(
            spark, SCHEMA, [(1, "a", 1), (1, None, 2), (2, "a", 3), (3, "a", 4)]
        )
    )
    return table


def test_merge_inserts_updates_and_deletes_only_in_affected_partitions(spark, table):
    original_files = list((table.folder / "week_ord=3").names())
    updates_df = create_dataframe(spark, SCHEMA, [(1, None, 20), (4, "b", 5)])
    table.merge(
        updates_df,
        KEYS,
        outdated=updates_df.union(create_dataframe(spark, SCHEMA, [(2, "a", None)])),
    )
    assert collect_rows(table.read()) == [
        (1, "a", 1),
        (1, None, 20),
        (3, "a", 4),
        (4, "b", 5),
    ]
    assert list((table.folder / "week_ord=3").names()) == original_files


def test_merge_scans_existing_and_staged_rows_only_when_writing(
    spark, table, monkeypatch
):
    updates_df = create_dataframe(spark, SCHEMA, [(1, None, 20), (2, "b", 5)])
    collect_plans = []
    write_plans = []
    df_class = type(updates_df)
    original_collect = df_class.collect
    original_write = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "collect",
        lambda df: collect_plans.append(explain_plan(df)) or original_collect(df),
    )
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: write_plans.append(explain_plan(df)) or original_write(df)),
    )
    table.merge(updates_df, KEYS)
    assert not any("Scan parquet" in plan for plan in collect_plans)
    assert [plan.count(") Scan parquet") for plan in write_plans] == [1, 1]
    # Range partitioning would need an extra full scan to sample the partition bounds.
    assert not any("rangepartitioning" in plan for plan in write_plans)


def test_merge_handles_null_keys_duplicate_keys_and_empty_input_with_many_tasks(
    spark, table, monkeypatch
):
    monkeypatch.setattr(tables, "STORED_BYTES_PER_TASK", 100)
    table.replace(
        create_dataframe(
            spark, SCHEMA, [(1, None, 1), (1, "", 2), (1, "a", 3), (2, None, 4)] * 2
        )
    )
    original_rows = collect_rows(table.read())
    empty_df = create_dataframe(spark, SCHEMA, [])
    table.merge(empty_df, KEYS, outdated=empty_df)
    assert collect_rows(table.read()) == original_rows
    updates_df = create_dataframe(spark, SCHEMA, [(1, None, None)] * 2)
    table.merge(
        updates_df,
        KEYS,
        outdated=updates_df.union(
            create_dataframe(spark, SCHEMA, [(1, "a", 0), (2, None, 0)] * 2)
        ),
    )
    assert collect_rows(table.read()) == [
        (1, "", 2),
        (1, "", 2),
        (1, None, None),
        (1, None, None),
    ]


@pytest.mark.parametrize("is_stored", [True, False])
def test_merge_splits_only_large_partitions_across_tasks(
    spark, table, monkeypatch, is_stored
):
    monkeypatch.setattr(tables, "STORED_BYTES_PER_TASK", 20_000)
    monkeypatch.setattr(tables, "CHANGED_ROWS_PER_TASK", 1000)
    large_df = spark.range(20_000).selectExpr(
        "9 as week_ord", "string(id) as name", "id as clicks"
    )
    updates_df = create_dataframe(spark, SCHEMA, [(1, "a", 5), (9, "a", 5)])
    if is_stored:
        table.replace_partitions(large_df, [9])
    table.merge(updates_df if is_stored else updates_df.union(large_df), KEYS)
    rows_per_file_df = (
        table.read()
        .selectExpr("week_ord", "input_file_name() as file")
        .groupBy("week_ord", "file")
        .count()
    )
    small_partition_file, *large_partition_files = collect_rows(
        rows_per_file_df.filter("week_ord in (1, 9)").drop("file")
    )
    assert small_partition_file == (1, 2)
    assert len(large_partition_files) == 4 and all(
        4500 < count < 5500 for _, count in large_partition_files
    )


def test_merge_retry_restores_partition_lost_in_crash(spark, table):
    updates_df = create_dataframe(spark, SCHEMA, [(1, None, 20)])
    with stopping_at(DataFrameWriter, "parquet", call=2), pytest.raises(SimulatedCrash):
        table.merge(updates_df, KEYS)
    updates_df.drop("week_ord").limit(0).write.parquet(
        (table.folder / "week_ord=1").path, mode="overwrite"
    )
    table.merge(updates_df, KEYS)
    assert collect_rows(table.read().filter("week_ord = 1")) == [
        (1, "a", 1),
        (1, None, 20),
    ]


def test_uncommitted_version_is_not_visible_to_readers(spark, output):
    table = VersionedTable(Folder(spark, output), SCHEMA)
    assert table.read().isEmpty()
    table.publish(create_dataframe(spark, SCHEMA, [(1, "first", 1)]))
    with stopping_at(Folder, "write_note"), pytest.raises(SimulatedCrash):
        table.publish(create_dataframe(spark, SCHEMA, [(1, "stopped", 2)]))
    assert collect_rows(table.read()) == [(1, "first", 1)]
    table.publish(create_dataframe(spark, SCHEMA, [(1, "third", 3)]))
    assert collect_rows(table.read()) == [(1, "third", 3)]


def test_scratch_output_is_under_session_checkpoint_dir(spark):
    assert scratch.resolve_output_folder(spark).path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_tables_are_deleted_on_context_exit(spark):
    checkpoint_folder = scratch.get_checkpoint_folder(spark)
    original_entries = set(checkpoint_folder.names())
    with scratch.scratch_tables(spark) as materialize:
        result_df = scratch.eager_checkpoint(materialize(spark.range(3)))
        assert set(checkpoint_folder.names()) > original_entries
    assert (set(checkpoint_folder.names()), result_df.count()) == (original_entries, 3)


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.checkpoint.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors"):
        scratch.get_checkpoint_folder(spark)
