"""Test queries that have no SQL definition against brute-force results or their stated error bounds."""

from __future__ import annotations

import math
import string

import pytest

from partpulse.analysis.calibration import trending_significance
from partpulse.analysis.catalog_links import uncatalogued_pair_matching
from partpulse.analysis.estimates import (
    approx_active_products,
    approx_leading_products,
    approx_weekly_click_quantiles,
    sampled_report_sizes,
)
from partpulse.analysis.slow_shifts import demand_change_points
from partpulse.quality.inputs import calendar_validation
from tests import brute_force
from tests.support import (
    date_of,
    make_fact,
    collect_rows,
    write_warehouse,
)


@pytest.fixture(params=["sample", "awkward_and_large"])
def source(request):
    return request.getfixturevalue(request.param)


def pair_totals(source):
    return {
        pair: sum(filter(None, sums.values()))
        for pair, sums in brute_force.weekly_sums(source).items()
    }


def test_p_and_q_values_stay_in_range_for_large_counts(spark, awkward_and_large):
    rows = collect_rows(trending_significance(spark, awkward_and_large))
    assert max(row[3] for row in rows) > 10**10
    assert all(1e-9 <= p_value <= q_value <= 1 for *_, p_value, q_value in rows)


def test_active_product_estimate_ignores_duplicates_and_row_order(spark, tmp_path):
    facts = [
        make_fact(date_of(425 + part % 26), "m", str(part), 1) for part in range(12_000)
    ]
    baseline, with_duplicates = (
        collect_rows(
            approx_active_products(
                spark, write_warehouse(tmp_path / name, mfr_part_aggr=rows)
            ).drop("fact_rows")
        )
        for name, rows in (("once", facts), ("twice", facts[::-1] + facts))
    )
    assert baseline == with_duplicates
    assert baseline[-1][-1] == pytest.approx(12_000, rel=0.05)
