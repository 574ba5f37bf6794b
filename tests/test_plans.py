"""Test the physical plan properties that affect performance on a large cluster."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import expr

from partpulse.commands import QUERIES
from partpulse.periods import REPORT_DAYS, REPORT_WEEKS, Span
from partpulse.plans.evidence import build_day_blocks
from partpulse.plans.reports import daily_reports, weekly_reports
from partpulse.quality.late_rows import build_snapshot_blocks
from partpulse.sources.warehouse import Warehouse
from tests.support import date_of, make_fact, explain_plan, write_warehouse


def parse_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, flags=re.MULTILINE)


@pytest.mark.parametrize(
    ("reports", "as_of", "shuffles"),
    [
        (daily_reports, Span.at(4990), 1),
        (weekly_reports, Span.at(451), 1),
        (daily_reports, REPORT_DAYS, 2),
        (weekly_reports, REPORT_WEEKS, 2),
    ],
)
def test_reports_share_one_pruned_scan_without_joins_or_python_udfs(
    spark, sample, reports, as_of, shuffles
):
    warehouse = Warehouse(spark, sample)
    plan = explain_plan(reports(warehouse.facts, warehouse.calendar, as_of))
    operators = parse_plan_operators(plan)
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, shuffles)
    assert operators[operators.index("Exchange") - 1] == "HashAggregate"
    assert not re.search("Join|Window|Python|Arrow", " ".join(operators))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(date_key.*LessThanOrEqual\(date_key",
        plan,
    )
    assert "loaded_at" not in plan


def test_path_like_name_filter_is_pushed_down_when_all_reports_apply_it(spark, sample):
    assert "Not(StringContains(mfr_name,../))" in explain_plan(
        QUERIES["trending_week"](spark, sample)
    )


@pytest.mark.parametrize(
    "name", ["underperforming_still_falling", "mfr_change_drivers"]
)
def test_top_n_limit_is_applied_before_shuffle(spark, sample, name):
    assert re.search(
        r"row_number\(\), \d+, Partial", explain_plan(QUERIES[name](spark, sample))
    )


def test_late_row_replay_scales_linearly_with_arrivals(spark, tmp_path):
    daily_late_facts = [
        make_fact(date_of(417, day), "m", "p", 1, hours=54) for day in range(200)
    ]
    warehouse = Warehouse(
        spark, write_warehouse(tmp_path, mfr_part_aggr=daily_late_facts)
    )
    arrivals_df = build_day_blocks(
        warehouse.facts,
        warehouse.calendar,
        REPORT_DAYS,
        [expr("date_ord + 3 as arrival")],
    )
    snapshot_blocks_df = build_snapshot_blocks(arrivals_df).select(
        "view_start", "block"
    )
    assert (
        snapshot_blocks_df.count()
        == snapshot_blocks_df.distinct().count()
        < 5 * len(daily_late_facts)
    )
