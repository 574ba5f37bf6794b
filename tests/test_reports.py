"""Test the four reports on cases that can be verified by hand, using week 430 as the as-of week."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from partpulse.periods import Span
from partpulse.plans.reports import (
    daily_reports,
    trending_day,
    trending_week,
    underperforming_day,
    underperforming_week,
    weekly_reports,
)
from partpulse.plans.rules import TRENDING, UNDERPERFORMING
from partpulse.session import temporary_defaults
from partpulse.sources.calendar import CalendarError
from partpulse.sources.warehouse import Warehouse
from tests.support import (
    calendar_rows,
    date_of,
    make_fact,
    ordinal_of,
    collect_rows,
    weekly_facts,
    write_warehouse,
)

WEEK = 430
MONDAY = date_of(WEEK)
STEADY = dict.fromkeys(range(404, 426), 10)
FALLING = STEADY | {426: 5, 427: 4, 428: 3, 429: 2}
ALTERNATING = {week: 12 if week % 2 else 8 for week in range(405, 429)}
RISING = ALTERNATING | {429: 13}
REPORT_COLUMNS = [
    "report",
    "mfr_name",
    "part_number",
    "historic_mean",
    "historic_stdev",
    "confidence",
    "margin",
]

CASES = {
    ("m", "falling"): FALLING,
    ("m", "rising"): RISING,
    ("m", "on the threshold"): ALTERNATING | {429: 12},
    ("m", "silent"): STEADY,
    ("m", "new"): {429: 50},
    ("m", "one recent week"): STEADY | {429: 1},
    ("m", "null last week"): STEADY | {427: 1, 429: None},
    ("m", "outside the windows"): FALLING | {403: 9_000, 430: 9_000},
    ("m", "12 weeks, rising"): dict.fromkeys(range(417, 429), 1) | {429: 2},
    ("m", "13 weeks, rising"): dict.fromkeys(range(416, 429), 1) | {429: 2},
    ("m", "12 weeks, falling"): dict.fromkeys(range(410, 421), 9) | {429: 1},
    ("m", "13 weeks, falling"): dict.fromkeys(range(410, 422), 9) | {429: 1},
    ("m", "huge but unlisted"): dict.fromkeys(range(404, 430), 10**16),
    ("m", ""): FALLING,
    ("m", None): FALLING,
    ("m", " "): FALLING,
    (None, "falling"): FALLING,
    ("a/../b", "falling"): FALLING,
    ("a/../b", "rising"): RISING,
    ("ab/", "rising"): RISING,
}


@pytest.fixture(scope="module")
def cases(tmp_path_factory):
    facts = [
        row for pair, clicks in CASES.items() for row in weekly_facts(*pair, clicks)
    ]
    split_facts = [
        make_fact(date_of(week, n % 7), "m", "split", 1)
        for week, clicks in FALLING.items()
        for n in range(clicks)
    ]
    return write_warehouse(
        tmp_path_factory.mktemp("cases"), mfr_part_aggr=facts + split_facts
    )


@pytest.fixture(scope="module")
def underperforming(spark, cases):
    return index_by_pair(underperforming_week(spark, cases, WEEK))


@pytest.fixture(scope="module")
def trending(spark, cases):
    return index_by_pair(trending_week(spark, cases, WEEK))


def index_by_pair(report_df):
    return {row[3:5]: row[5:] for row in collect_rows(report_df)}


def test_underperforming_metrics(underperforming):
    expected = (Decimal(9), Decimal("2.3859"), 100, Decimal("3.5"), 3, True)
    assert underperforming["m", "falling"] == expected
    assert underperforming["m", "split"] == expected
    assert underperforming["m", "outside the windows"] == expected
    assert underperforming["m", "one recent week"][3:5] == (Decimal(1), 0)
    assert underperforming["m", "null last week"][2:5] == (92, Decimal(1), None)


def test_trending_metrics(trending):
    assert trending["m", "rising"] == (
        Decimal(10),
        Decimal(2),
        96,
        13,
        Decimal(1),
        True,
    )


def test_trending_includes_only_pairs_strictly_above_threshold(trending):
    assert set(trending) == {
        ("m", "rising"),
        ("ab/", "rising"),
        ("m", "12 weeks, rising"),
        ("m", "13 weeks, rising"),
    }


def test_underperforming_requires_non_empty_names_and_data_in_both_windows(
    underperforming,
):
    assert ("m", " ") in underperforming
    assert not {
        ("m", ""),
        ("m", None),
        (None, "falling"),
        ("m", "silent"),
        ("m", "new"),
    } & set(underperforming)


def test_confidence_is_truncated_and_meets_threshold_at_50(underperforming, trending):
    assert [trending["m", f"{weeks} weeks, rising"][2::3] for weeks in (12, 13)] == [
        (48, False),
        (52, True),
    ]
    assert [
        underperforming["m", f"{weeks} weeks, falling"][2::3] for weeks in (12, 13)
    ] == [(46, False), (50, True)]


def test_monday_daily_reports_match_weekly_except_for_path_like_names(
    spark, cases, underperforming, trending
):
    assert index_by_pair(trending_day(spark, cases, MONDAY)) == trending
    daily_metrics = index_by_pair(underperforming_day(spark, cases, MONDAY))
    assert ("a/../b", "falling") not in daily_metrics
    assert (
        daily_metrics | {("a/../b", "falling"): daily_metrics["m", "falling"]}
        == underperforming
    )


def test_rule_controls_path_like_name_filtering(spark, cases):
    warehouse = Warehouse(spark, cases)
    rules = [
        replace(
            UNDERPERFORMING, daily_keeps_path_like=True, weekly_keeps_path_like=False
        ),
        TRENDING,
    ]
    daily_df = daily_reports(
        warehouse.facts, warehouse.calendar, Span.at(ordinal_of(MONDAY)), rules
    )
    weekly_df = weekly_reports(
        warehouse.facts, warehouse.calendar, Span.at(WEEK), rules
    )
    assert [
        df.filter("mfr_name = 'a/../b'").count() for df in (daily_df, weekly_df)
    ] == [1, 0]


def test_as_of_outside_calendar_returns_empty_report(spark, cases):
    assert trending_day(spark, cases, dt.date(2040, 1, 1)).isEmpty()
    assert underperforming_week(spark, cases, 9_000).isEmpty()


def test_missing_calendar_day_excludes_its_facts_and_reports(spark, tmp_path):
    incomplete_calendar = [
        row for row in calendar_rows() if row[0] not in (date_of(429, 2), MONDAY)
    ]
    source = write_warehouse(
        tmp_path,
        mfr_part_aggr=weekly_facts("m", "p", FALLING),
        date_dim=incomplete_calendar,
    )
    assert index_by_pair(underperforming_week(spark, source, WEEK))["m", "p"][2:5] == (
        96,
        Decimal(4),
        2,
    )
    warehouse = Warehouse(spark, source)
    monday_ord = ordinal_of(MONDAY)
    reports_df = daily_reports(
        warehouse.facts, warehouse.calendar, Span(monday_ord - 1, monday_ord + 1)
    )
    assert collect_rows(reports_df.select("date_ord")) == [
        (monday_ord - 1,),
        (monday_ord + 1,),
    ]


def test_week_spanning_year_boundary_uses_earlier_year(spark, tmp_path):
    source = write_warehouse(
        tmp_path, mfr_part_aggr=weekly_facts("m", "p", {415: 1, 416: 2})
    )
    assert trending_week(spark, source, 417).first()[:3] == (2024, "2025-W01", 417)


def test_duplicate_calendar_day_raises(spark, tmp_path):
    source = write_warehouse(
        tmp_path, date_dim=calendar_rows() + calendar_rows(WEEK, WEEK)[:1]
    )
    with pytest.raises(CalendarError, match="2 times"):
        trending_day(spark, source, MONDAY)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_reported_metric_overflow_raises(spark, tmp_path, ansi):
    source = write_warehouse(
        tmp_path, mfr_part_aggr=weekly_facts("m", "p", {428: 10_000, 429: 10_001})
    )
    with temporary_defaults(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        PySparkException, match="overflow"
    ):
        trending_week(spark, source, WEEK).collect()


def test_multi_day_run_matches_single_day_runs(spark, awkward_and_large):
    warehouse = Warehouse(spark, awkward_and_large)
    columns = ["date_ord", "recent_drop", *REPORT_COLUMNS]
    range_rows = collect_rows(
        daily_reports(warehouse.facts, warehouse.calendar, Span(4560, 4999)).select(
            columns
        )
    )
    for day in (4560, 4817, 4818, 4999):
        day_rows = collect_rows(
            daily_reports(warehouse.facts, warehouse.calendar, Span.at(day)).select(
                columns
            )
        )
        assert day_rows
        assert day_rows == [row for row in range_rows if row[0] == day]


@pytest.mark.parametrize(
    ("weeks", "checked"),
    [(Span(390, 452), [390, 427, 428, 452]), (Span(390, 428), [428])],
)
def test_multi_week_run_matches_single_week_runs(
    spark, awkward_and_large, weeks, checked
):
    warehouse = Warehouse(spark, awkward_and_large)
    columns = ["week_ord", *REPORT_COLUMNS]
    range_rows = collect_rows(
        weekly_reports(warehouse.facts, warehouse.calendar, weeks).select(columns)
    )
    for week in checked:
        week_rows = collect_rows(
            weekly_reports(warehouse.facts, warehouse.calendar, Span.at(week)).select(
                columns
            )
        )
        assert week_rows
        assert week_rows == [row for row in range_rows if row[0] == week]
