"""Test that streaming results match their batch equivalents, regardless of arrival order or restarts."""

from __future__ import annotations

import random

import pytest
from partpulse.folders import Folder
from partpulse.operators.joins import narrow_to
from partpulse.sinks.tables import Table
from partpulse.sources.warehouse import Warehouse
from partpulse.streaming import alerts, runner
from partpulse.streaming.alerts import stream_threshold_alerts
from partpulse.streaming.backlog import Backlog
from partpulse.streaming.clicks import stream_click_rollup
from partpulse.streaming.overrides import (
    prefilter_overridden_facts,
    stream_corrections_upsert,
)
from partpulse.streaming.reports import stream_weekly_reports
from tests.support import (
    add_file,
    date_of,
    timestamp_at,
    explain_plan,
    collect_rows,
    weekly_facts,
    write_warehouse,
)

STREAMED_TABLES = {
    "stream_weekly_reports": "mfr_part_aggr",
    "stream_click_rollup": "part_click_log",
    "stream_mfr_sliding_clicks": "part_click_log",
    "stream_threshold_alerts": "part_click_log",
    "stream_corrections_upsert": "mfr_part_corrections",
}


def make_click(click_id, hour, delay_hours=0):
    return (
        click_id,
        timestamp_at(date_of(452), hour),
        timestamp_at(date_of(452), hour + delay_hours),
        None,
        "m",
        "p",
    )


def test_report_row_is_inserted_then_blocked_on_overflow_then_deleted(
    spark, tmp_path, output
):
    source = write_warehouse(
        tmp_path, mfr_part_aggr=weekly_facts("m", "p", {449: 1, 450: 5})
    )
    assert collect_rows(
        stream_weekly_reports(spark, source, output).select("clicks_this_week")
    ) == [(5,)]
    add_file(source, "mfr_part_aggr", weekly_facts("m", "p", {450: 20_000}))
    with pytest.raises(OverflowError):
        stream_weekly_reports(spark, source, output)
    add_file(source, "mfr_part_aggr", weekly_facts("m", "p", {449: 30_000}))
    assert stream_weekly_reports(spark, source, output).isEmpty()


def test_backlog_publishes_latest_updates_once_despite_interrupted_cleanup(
    spark, output, monkeypatch
):
    folder = Folder(spark, output)
    schema = "key int, value string"
    published = []
    backlog = Backlog(folder, schema, ["key"])
    for batch_id, rows in enumerate([[(1, "old"), (2, "only")], [], [(1, "new")]]):
        backlog.add(spark.createDataFrame(rows, schema), batch_id)
    monkeypatch.setattr(Table, "clear", lambda _: None)
    for _ in range(2):
        backlog.drain(lambda updates_df: published.append(collect_rows(updates_df)))
        (folder / "_published.json").write_bytes(b"")
    assert published == [[(1, "new"), (2, "only")]]


def test_late_clicks_are_quarantined_once_with_disk_backed_state(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(runner, "is_local", lambda _: False)
    clicks = [
        make_click(1, 5),
        make_click(2, 5, delay_hours=48),
        make_click(3, 5, delay_hours=49),
    ]
    source = write_warehouse(tmp_path, part_click_log=clicks)
    stream_click_rollup(spark, source, output)
    add_file(source, "part_click_log", [*clicks, make_click(4, 6)])
    assert collect_rows(stream_click_rollup(spark, source, output)) == [
        (date_of(452), "m", "p", 3)
    ]
    assert collect_rows(
        spark.read.parquet(f"{output}/late_clicks").select("click_id")
    ) == [(3,)]


def test_out_of_order_click_changes_which_click_triggers_alert(spark, tmp_path, output):
    history = weekly_facts("m", "p", dict.fromkeys(range(439, 452), 2))
    source = write_warehouse(
        tmp_path,
        mfr_part_aggr=history,
        part_click_log=[make_click(n, n) for n in (5, 6, 7)],
    )
    alert_columns = ["threshold", "click_id", "clicks_this_week"]
    assert collect_rows(
        stream_threshold_alerts(spark, source, output).select(alert_columns)
    ) == [(2, 7, 3)]
    add_file(source, "part_click_log", [make_click(9, 1), make_click(7, 7)])
    assert collect_rows(
        stream_threshold_alerts(spark, source, output).select(alert_columns)
    ) == [(2, 6, 4)]


def test_stale_upsert_does_not_restore_deleted_key(spark, tmp_path, output):
    day = date_of(450, 2)
    delete_row = (1, timestamp_at(day, 90), "delete", day, "m", "p", None)
    source = write_warehouse(
        tmp_path,
        mfr_part_aggr=weekly_facts("m", "p", {450: 7}),
        mfr_part_corrections=[delete_row],
    )
    stream_corrections_upsert(spark, source, output)
    next_batch = [
        (2, timestamp_at(day, 80), "upsert", day, "m", "p", 3),
        (3, timestamp_at(day, 99), "redo", day, "m", "p", 4),
    ]
    add_file(source, "mfr_part_corrections", next_batch)
    assert collect_rows(stream_corrections_upsert(spark, source, output)) == [
        (day, "m", "p", 1, "delete", 7, None, -7)
    ]
    assert collect_rows(
        spark.read.parquet(f"{output}/quarantined_streamed_corrections").select("op")
    ) == [("redo",)]


def test_polling_stream_raises_on_reported_metric_overflow_after_catching_up(
    spark, tmp_path, output, monkeypatch
):
    source = write_warehouse(tmp_path, mfr_part_aggr=weekly_facts("m", "p", {449: 1}))
    pending_batches = iter([weekly_facts("m", "p", {450: 20_000})])
    monkeypatch.setattr(
        runner,
        "sleep",
        lambda _: add_file(source, "mfr_part_aggr", next(pending_batches)),
    )
    with pytest.raises(OverflowError):
        stream_weekly_reports(spark, source, output, poll_seconds=60)


def test_clicks_read_per_alert_batch_stay_bounded_over_the_week(
    spark, tmp_path, output, monkeypatch
):
    parts = [str(hour) for hour in range(10)]
    history = [
        row
        for part in parts
        for row in weekly_facts("m", part, dict.fromkeys(range(439, 452), int(part)))
    ]
    source = write_warehouse(tmp_path, mfr_part_aggr=history)
    for hour in range(10):
        add_file(
            source,
            "part_click_log",
            [(*make_click(100 * hour + int(part), hour)[:-1], part) for part in parts],
        )
    row_counts = []
    monkeypatch.setattr(
        alerts,
        "narrow_to",
        lambda df, keys_df: row_counts.append(df.count()) or narrow_to(df, keys_df),
    )
    alerts_df = stream_threshold_alerts(spark, source, output, files_per_batch=1)
    assert collect_rows(alerts_df.select("click_id", "clicks_this_week")) == [
        (101 * hour, 10) for hour in range(10)
    ]
    assert max(row_counts) == 10


def test_facts_without_overrides_are_filtered_before_shuffle(spark, sample):
    warehouse = Warehouse(spark, sample)
    filtered_df = prefilter_overridden_facts(
        warehouse.read("mfr_part_corrections"), warehouse.facts
    )
    assert 0 < filtered_df.count() < warehouse.facts.count() / 10
    assert "In(date_key" in explain_plan(
        filtered_df
    ) and "SortMergeJoin" not in explain_plan(filtered_df)
