"""Tests for batch job outputs, idempotency and crash recovery."""

from __future__ import annotations

import csv
import datetime as dt
import shutil
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

from partpulse.commands import QUERIES
from partpulse.folders import Folder
from partpulse.jobs import snapshot
from partpulse.jobs.backfill import backfill_days, backfill_weeks
from partpulse.jobs.catch_up import catch_up_days
from partpulse.jobs.closing import weekly_close
from partpulse.jobs.compaction import fact_history_compaction
from partpulse.jobs.delivery import mfr_report_export, read_delivery
from partpulse.jobs.fact_tables import (
    clean_fact_table,
    fact_corrections_merge,
    fact_export_load,
)
from partpulse.jobs.nightly import run_night
from partpulse.jobs.restatement import (
    daily_report_restatement,
    restate_daily_reports,
    restate_weekly_reports,
)
from partpulse.periods import Span
from partpulse.plans.layouts import DAY, TRENDING_LAYOUT, UNDERPERFORMING_LAYOUT, WEEK
from partpulse.plans.reports import trending_week, underperforming_week
from partpulse.sinks.report_tables import ReportTables
from partpulse.sinks.tables import PartitionedTable
from tests.support import (
    SimulatedCrash,
    add_file,
    date_of,
    connect_duckdb,
    make_fact,
    timestamp_at,
    ordinal_of,
    collect_rows,
    stopping_at,
    weekly_facts,
    write_warehouse,
)

RISING = weekly_facts("m", "p", {427: 1, 428: 1, 429: 5})


def read_stored_reports(spark, output, grain):
    return collect_rows(ReportTables(Folder(spark, str(output)), grain).read())


def test_snapshot_overwrites_all_rows_and_defaults_to_today(
    spark, tmp_path, output, monkeypatch
):
    source = write_warehouse(tmp_path, mfr_part_aggr=RISING)
    snapshot.rebuild_daily_reports(spark, source, output, date_of(430))
    monkeypatch.setattr(snapshot, "utc_today", lambda: date_of(430, 1))
    snapshot.rebuild_daily_reports(spark, source, output)
    assert [row[2] for row in read_stored_reports(spark, output, DAY)] == [
        date_of(430, 1)
    ]
    snapshot.rebuild_daily_reports(spark, source, output, dt.date(2040, 1, 1))
    for layout in (UNDERPERFORMING_LAYOUT, TRENDING_LAYOUT):
        stored_df = spark.read.parquet(f"{output}/{layout.table_name(DAY)}")
        assert (stored_df.count(), len(stored_df.columns)) == (0, 11)


def test_overflow_error_preserves_previous_snapshot(spark, tmp_path, output):
    source = write_warehouse(tmp_path, mfr_part_aggr=RISING)
    before = collect_rows(
        snapshot.rebuild_daily_reports(spark, source, output, date_of(430)).read()
    )
    add_file(source, "mfr_part_aggr", weekly_facts("m", "p", {429: 20_000}))
    with pytest.raises(PySparkException, match="overflow"):
        snapshot.rebuild_daily_reports(spark, source, output, date_of(430))
    assert read_stored_reports(spark, output, DAY) == before != []


def test_weekly_close_retry_counts_each_source_once_and_preserves_other_weeks(
    spark, tmp_path, output
):
    day = date_of(452, 2)
    source = write_warehouse(
        tmp_path,
        mfr_part_aggr=RISING + weekly_facts("m", "p", {452: 7}),
        mfr_part_corrections=[
            (n, timestamp_at(day, n), op, day, "m", "p", 100)
            for n, op in enumerate(["upsert", "redo"])
        ],
        fact_export_lines=[
            (n, "a.csv", n, line)
            for n, line in enumerate(["head", f"{day},m,p,20", "bad"], 1)
        ],
        part_click_log=[(1, timestamp_at(day), timestamp_at(day), None, "m", "p")] * 2,
    )
    backfill_weeks(spark, source, output, Span.at(430))
    with stopping_at(ReportTables, "replace_range"), pytest.raises(SimulatedCrash):
        weekly_close(spark, source, output)
    weekly_close(spark, source, output)
    assert [(row[3], row[-3]) for row in read_stored_reports(spark, output, WEEK)] == [
        (430, 5),
        (453, 121),
    ]
    assert [
        spark.read.parquet(f"{output}/quarantined_{name}").count()
        for name in ("export_lines", "corrections")
    ] == [1, 1]


def test_interrupted_export_leaves_no_stale_manifest(spark, tmp_path, output):
    source = write_warehouse(tmp_path, mfr_part_aggr=RISING)
    assert mfr_report_export(spark, source, output, week=430).count() == 1
    with stopping_at(DataFrameWriter, "csv", call=2), pytest.raises(SimulatedCrash):
        mfr_report_export(spark, source, output, week=431)
    assert spark.read.parquet(f"{output}/manifest").isEmpty()


def test_correction_restates_seven_affected_daily_reports(spark, tmp_path):
    wednesday = date_of(429, 2)
    correction = (1, timestamp_at(date_of(440)), "upsert", wednesday, "m", "p", 6)
    source = write_warehouse(
        tmp_path, mfr_part_aggr=RISING, mfr_part_corrections=[correction]
    )
    changes_df = daily_report_restatement(
        spark, source, Span(-3, 9).shift(ordinal_of(wednesday))
    )
    affected_days = Span(1, 7).shift(ordinal_of(wednesday))
    assert collect_rows(changes_df) == [
        ("trending", day, "m", "p", "changed", 1, 1, 5, 6) for day in affected_days
    ]


def test_backfill_rerun_clears_week_with_no_qualifying_products(
    spark, tmp_path, output
):
    source = write_warehouse(tmp_path, mfr_part_aggr=RISING)
    backfill_weeks(spark, source, output, Span(429, 430))
    assert len(read_stored_reports(spark, output, WEEK)) == 1
    add_file(source, "mfr_part_aggr", weekly_facts("m", "p", {427: 9}))
    backfill_weeks(spark, source, output, Span(429, 430))
    assert read_stored_reports(spark, output, WEEK) == []


def test_nightly_runs_respect_load_cutoff_and_count_facts_once(spark, tmp_path, output):
    monday, tuesday, wednesday = (date_of(430, weekday) for weekday in range(3))
    fact_loaded_monday_6am = make_fact(date_of(429, 6), "m", "p", 100, hours=30)
    source = write_warehouse(tmp_path, mfr_part_aggr=[*RISING, fact_loaded_monday_6am])
    run_night(spark, source, output, monday)
    with stopping_at(Folder, "write_note"), pytest.raises(SimulatedCrash):
        run_night(spark, source, output, tuesday)
    for run_date in (wednesday, tuesday, monday):
        tables = run_night(spark, source, output, run_date)
    expected = [
        (ordinal_of(monday), 5),
        (ordinal_of(tuesday), 105),
        (ordinal_of(wednesday), 105),
    ]
    assert (
        collect_rows(tables.read().select("date_ord", "clicks_this_week")) == expected
    )
    assert spark.read.parquet(f"{output}/nightly_facts/run-{wednesday}").count() == 1


def test_nightly_run_is_rejected_before_load_cutoff(spark, awkward, output):
    with pytest.raises(ValueError, match="can still be loaded"):
        run_night(spark, awkward, output, dt.date(9000, 1, 1))


def test_union_of_clean_and_quarantined_facts_equals_input(spark, awkward, output):
    for _ in range(2):
        clean_df = clean_fact_table(spark, awkward, output)
    columns = ["date_key", "mfr_name", "part_number", "clicks"]
    union_df = clean_df.select(columns).union(
        spark.read.parquet(f"{output}/quarantined_facts").select(columns)
    )
    assert collect_rows(union_df) == collect_rows(
        connect_duckdb(awkward).table("mfr_part_aggr").select(*columns).to_arrow_table()
    )


def test_corrections_merge_is_idempotent(spark, awkward, tmp_path, output):
    merged = collect_rows(fact_corrections_merge(spark, awkward, output).drop("origin"))
    corrections = collect_rows(
        connect_duckdb(awkward).table("mfr_part_corrections").to_arrow_table()
    )
    merged_source = write_warehouse(
        tmp_path,
        mfr_part_aggr=[make_fact(*row) for row in merged],
        mfr_part_corrections=corrections,
    )
    assert (
        collect_rows(
            fact_corrections_merge(spark, merged_source, output).drop("origin")
        )
        == merged
    )
    invalid = {row for row in corrections if row[2] not in ("upsert", "delete")}
    assert Counter(
        collect_rows(spark.read.parquet(f"{output}/quarantined_corrections"))
    ) == Counter(invalid)


def test_restatement_retry_matches_backfill_of_corrected_facts(spark, tmp_path, output):
    history, weeks = {427: 1, 428: 1}, Span(430, 431)
    old_clicks = {"kept": 5, "changed": 5, "removed": 5, "added": 1}
    new_clicks = {"kept": 5, "changed": 6, "removed": 1, "added": 5}
    old_facts, new_facts = (
        [
            row
            for part, clicks in clicks_by_part.items()
            for row in weekly_facts("m", part, history | {429: clicks})
        ]
        for clicks_by_part in (old_clicks, new_clicks)
    )
    corrections = [
        (
            i,
            timestamp_at(date_of(432)),
            "upsert",
            date_of(429, 2),
            "m",
            part,
            new_clicks[part],
        )
        for i, part in enumerate(["changed", "removed", "added"])
    ]
    source = write_warehouse(
        tmp_path / "old", mfr_part_aggr=old_facts, mfr_part_corrections=corrections
    )
    backfill_weeks(spark, source, output, weeks)
    with stopping_at(PartitionedTable, "merge", call=2), pytest.raises(SimulatedCrash):
        restate_weekly_reports(spark, source, output, weeks)
    changes_df = restate_weekly_reports(spark, source, output, weeks)
    expected = [(change, change) for change in ("added", "changed", "removed")]
    assert collect_rows(changes_df.select("part_number", "change")) == expected
    assert restate_weekly_reports(spark, source, output, weeks).isEmpty()

    backfill_weeks(
        spark,
        write_warehouse(tmp_path / "new", mfr_part_aggr=new_facts),
        str(tmp_path / "fresh"),
        weeks,
    )
    assert read_stored_reports(spark, output, WEEK) == read_stored_reports(
        spark, tmp_path / "fresh", WEEK
    )


def test_export_with_unsafe_names_stays_inside_root_and_round_trips(spark, tmp_path):
    # Synthetic manufacturer names chosen to break path handling and CSV escaping.
    names = [
        "",
        " ",
        " a ",
        "A",
        "a",
        "../../up",
        'q"",\\"',
        "电",
        "电" * 900,
        "x\ny",
        "x\r\ny",
        "x\ry",
        "#",
        "a=b%2F",
    ]
    declining_clicks = dict.fromkeys(range(410, 426), 9) | {427: 1, 429: None}
    facts = [
        row
        for name in names
        for row in weekly_facts(name, f" {name},", declining_clicks)
    ] + RISING
    source = write_warehouse(tmp_path / "source", mfr_part_aggr=facts)
    root = tmp_path / "out" / "delivery"
    mfr_report_export(spark, source, str(root), week=429)
    manifest = mfr_report_export(spark, source, str(root), week=430).collect()

    assert len({row.folder.lower() for row in manifest}) == len(names) + 1
    assert {file.parent for file in tmp_path.rglob("*.csv")} == {
        root / row.folder for row in manifest
    }
    for row in manifest:
        (file,) = (root / row.folder).glob("*.csv")
        with file.open(newline="", encoding="utf-8") as csv_file:
            assert [record["mfr_name"] for record in csv.DictReader(csv_file)] == [
                row.mfr_name
            ] * row.row_count
    for layout, report in (
        (UNDERPERFORMING_LAYOUT, underperforming_week),
        (TRENDING_LAYOUT, trending_week),
    ):
        assert collect_rows(read_delivery(spark, str(root), layout)) == collect_rows(
            report(spark, source, 430)
        )


@pytest.mark.parametrize(
    "name",
    [
        *(
            f"{report}_{grain}"
            for report in ("underperforming", "trending")
            for grain in ("day", "week")
        ),
        *(
            "daily_snapshot",
            "daily_backfill",
            "weekly_backfill",
            "click_log_to_reports",
            "nightly_report_append",
        ),
        *("weekly_report_restatement", "stream_weekly_reports"),
    ],
)
def test_large_counts_for_unreported_products_do_not_overflow(spark, tmp_path, name):
    weeks = range(387, 453)
    steady = weekly_facts("m", "steady", dict.fromkeys(weeks, 4 * 10**17))
    single_fact = weekly_facts("m", "once", {440: 2 * 10**18})
    old_spike = weekly_facts("m", "before", dict.fromkeys(weeks, 1) | {400: 2 * 10**18})
    noop_correction = (1, timestamp_at(date_of(452)), "upsert", *steady[50][:4])
    source = write_warehouse(
        tmp_path,
        mfr_part_aggr=steady + single_fact + old_spike,
        mfr_part_corrections=[noop_correction],
    )
    assert collect_rows(QUERIES[name](spark, source)) == []
