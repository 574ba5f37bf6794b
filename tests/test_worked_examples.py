"""Test queries on small synthetic datasets against hand-calculated results."""

from __future__ import annotations

from decimal import Decimal

import pytest

from partpulse.commands import QUERIES
from tests.support import (
    assert_same_rows,
    date_of,
    make_fact,
    timestamp_at,
    ordinal_of,
    collect_rows,
    weekly_facts,
    write_warehouse,
)

UNDER, TREND = "underperforming", "trending"
MONDAY = ordinal_of(date_of(451))
FRIDAY = ordinal_of(date_of(451, 4))

# Test cases for the three-product dataset: query name -> (filter, select expressions, expected rows).
THREE_PRODUCTS = {
    "silent_pairs": ("true", "*", [(451, "m", "silent", 446, 50, 5)]),
    "new_pairs": (
        "true",
        "*",
        [
            (426, "m", "spike", 2, 398),
            (426, "m", "fall", 10, None),
            (435, "m", "silent", 5, None),
        ],
    ),
    "median_based_trending": ("true", "*", [(451, "m", "spike", 2, 0, 9)]),
    "flag_episodes": (
        "true",
        "*",
        [
            (UNDER, "m", "fall", 448, 451, 4, 451, 3.6049, True),
            (TREND, "m", "spike", 451, 451, 1, 451, 7, True),
        ],
    ),
    "weekly_status_transitions": (
        "true",
        "*",
        [
            (448, "none", UNDER, 1),
            *((week, UNDER, UNDER, 1) for week in (449, 450, 451)),
            (451, "none", TREND, 1),
        ],
    ),
    "mfr_change_drivers": (
        "true",
        "* except (mfr_name)",
        [
            ("fall", 1, 40, 10, -30, -43),
            ("silent", 2, 20, 0, -20, -43),
            ("spike", 3, 8, 15, 7, -43),
        ],
    ),
    "underperforming_still_falling": (
        "true",
        "week_ord; shortfall; recent_drop_in_clicks",
        [(448, 1.2391, 6), (449, 2.7083, 7), (450, 4.41, 8), (451, 6.3462, 3)],
    ),
    "year_over_year_check": (
        "true",
        "*",
        [(TREND, "m", "spike", 9, 3, 3), (UNDER, "m", "fall", 10, None, None)],
    ),
    "zero_filled_reports": (
        "true",
        "*",
        [
            (TREND, "m", "spike", 25, 2, 0, 9),
            (UNDER, "m", "fall", 26, 8.8462, 2.7413, 2.5),
        ],
    ),
    "trend_follow_through": ("true", "*", [(UNDER, 88, 1, 1, 0, 1)]),
    "mfr_weekly_scorecard": (
        "week_ord = 451",
        "*",
        [(451, name, 3, 10, 1, 1, 1, 1) for name in ("m", None)],
    ),
    "history_baselines": (
        "week_ord = 451 and part_number = 'silent'",
        "* except (week_ord, mfr_name, part_number)",
        [(TREND, 13, 5, 0, 52, True), (UNDER, 13, 5, 0, 50, True)],
    ),
    "recent_buckets_28d": (
        "true",
        "*",
        [
            ("m", "fall", 3, 2, 1, None, 3, 2, 2),
            ("m", "spike", 2, 2, 9, None, 3, 4.3333, -7),
        ],
    ),
    "recent_calendar_weeks": (
        "true",
        "part_number; recent_mean; recent_drop",
        [("fall", 2.5, 3), ("spike", 3.75, -7)],
    ),
    "pair_scores_day": (
        f"report = '{UNDER}'",
        "part_number; outcome; round(z_score, 2)",
        [
            ("fall", "listed", -2.5),
            ("spike", "not_listed", 1.53),
            ("silent", "no_recent", None),
        ],
    ),
    "rolling_7d_clicks": (
        "clicks_7d = 9",
        "date_ord; active_days",
        [(MONDAY + day, 1) for day in range(-5, 2)],
    ),
    "daily_weekly_agreement": (
        f"date_ord in ({MONDAY}, {FRIDAY})",
        "* except (week_ord)",
        [
            (MONDAY, UNDER, 1, 0, 0),
            (MONDAY, TREND, 1, 0, 0),
            (FRIDAY, UNDER, 1, 0, 0),
            (FRIDAY, TREND, 0, 0, 1),
        ],
    ),
    "owner_group_trending": ("true", "*", [(2, 3, 13.76, 3.9828, 10, False)]),
    "replacement_chain_demand": (
        "true",
        "*",
        [(1, 2, 1, 10, 25, 48), (2, 2, 0, 15, 25, 48), (3, None, None, 0, None, None)],
    ),
    "mfr_and_category_reports": (
        "grain = 'category'",
        "*",
        [("category", "new", 451, TREND, 2, 0, 100, 9)],
    ),
    "flagged_pair_details": (
        "true",
        "is_underperforming; is_trending; product_id; weekly_clicks[0]; weekly_clicks[25]",
        [(True, False, 1, 10, 1), (False, True, 2, 2, 9)],
    ),
    "as_of_window_coverage": (
        f"date_ord = {FRIDAY} and window_name like 'recent%'",
        "* except (date_ord, calendar_date)",
        [
            ("recent_28d", 4962, 4989, 28, 3, 6, False),
            ("recent_7d", 4983, 4989, 7, 0, 0, False),
        ],
    ),
}


def assert_result_equals(result_df, expected):
    def normalize_rows(rows):
        return sorted(
            (
                [float(v) if type(v) in (int, Decimal) else v for v in row]
                for row in rows
            ),
            key=repr,
        )

    assert_same_rows(normalize_rows(collect_rows(result_df)), normalize_rows(expected))


def constant_weekly_clicks(
    first_week: int, last_week: int, clicks: int
) -> dict[int, int]:
    return dict.fromkeys(range(first_week, last_week + 1), clicks)


def make_product_facts(**weeks: dict[int, int | None]) -> list[tuple]:
    return [
        row for part, clicks in weeks.items() for row in weekly_facts("m", part, clicks)
    ]


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_query(name, facts, **tables):
        source = write_warehouse(
            tmp_path_factory.mktemp("example"), mfr_part_aggr=facts, **tables
        )
        return QUERIES[name](spark, source)

    return run_query


@pytest.mark.parametrize("name", THREE_PRODUCTS)
def test_query_results_for_spiking_falling_and_silent_products(run, name):
    facts = make_product_facts(
        spike={398: 3} | constant_weekly_clicks(425, 449, 2) | {450: 9},
        fall=constant_weekly_clicks(425, 446, 10) | {447: 4, 448: 3, 449: 2, 450: 1},
        silent=constant_weekly_clicks(434, 446, 5),
    )
    catalog = [
        (1, "m", "fall", None, "", 2),
        (2, "m", "spike", "new", "", None),
        (3, "m", "silent", None, "", 3),
    ]
    condition, columns, expected = THREE_PRODUCTS[name]
    result_df = run(
        name,
        facts,
        part_catalog=catalog,
        mfr_dim=[(1, "m", 3), (2, "n", 3), (3, "o", 2)],
    )
    assert_result_equals(
        result_df.filter(condition).selectExpr(*columns.split("; ")), expected
    )


def test_26_day_listing_enters_and_leaves_once_and_realerts_after_14_day_cooldown(run):
    facts = [
        make_fact(date_of(440, day), "m", "p", 2 ** max(day + 1, 0))
        for day in range(-182, 20)
    ]
    first_day = ordinal_of(date_of(440, 1))
    alerts_df = run("alerts_with_cooldown", facts)
    assert_result_equals(
        alerts_df,
        [(TREND, "m", "p", first_day, 1, 13), (TREND, "m", "p", first_day + 14, 2, 11)],
    )
    changes_df = (
        run("daily_report_changes", facts)
        .filter(f"report = '{TREND}'")
        .select("date_ord", "change")
    )
    assert_result_equals(changes_df, [(first_day, "entered"), (first_day + 26, "left")])


def test_cumulative_decline_alarms_only_above_four_stddevs(run):
    baseline = {week: 8 + 4 * (week % 2) for week in range(391, 417)}
    facts = make_product_facts(
        p=baseline | constant_weekly_clicks(417, 451, 10) | {417: 1, 418: 9, 419: 8}
    )
    assert_result_equals(run("cumulative_decline_alarms", facts), [("m", "p", 419, 9)])


def test_week_at_exactly_three_stddevs_is_not_clipped(run):
    facts = make_product_facts(
        stays=constant_weekly_clicks(440, 448, 1) | {449: 11, 450: 5},
        goes=constant_weekly_clicks(439, 448, 1) | {449: 11, 450: 5},
    )
    expected = [
        ("m", "stays", 0, 10, 0, 2, 3, False),
        ("m", "goes", 1, 10, 1, 1, 0, True),
    ]
    assert_result_equals(run("sigma_clipped_baseline", facts), expected)


def test_demand_slope_is_independent_of_intercept(run):
    low, high = (
        {week: intercept + 2 * (week - 425) for week in range(425, 451)}
        for intercept in (0, 1000)
    )
    expected = [
        ("m", "low", 26, 2, 1),
        ("m", "high", 26, 2, 1),
        ("m", "flat", 26, 0, None),
    ]
    assert_result_equals(
        run(
            "demand_slopes",
            make_product_facts(
                low=low, high=high, flat=constant_weekly_clicks(425, 450, 3)
            ),
        ),
        expected,
    )


def test_demand_classes_change_at_exactly_80_and_95_percent(run):
    classes_df = run(
        "flags_by_demand_class",
        make_product_facts(a={430: 80}, b={430: 15}, c={430: 5}),
    )
    assert_result_equals(
        classes_df.select("clicks_before", "demand_class"),
        [(0, "A"), (80, "B"), (95, "C")],
    )


def test_volume_monitor_accepts_exactly_50_and_150_percent_of_baseline(run):
    baseline_facts = [
        make_fact(date_of(440, day), "m", "p", 1) for day in range(-35, 0)
    ] * 4
    boundary_facts = [
        make_fact(date_of(440, day), "m", "p", 1)
        for day, row_count in enumerate([0, 1, 2, 6, 7])
        for _ in range(row_count)
    ]
    volume_df = run("daily_volume_monitor", baseline_facts + boundary_facts).filter(
        f"date_ord - {ordinal_of(date_of(440))} between 0 and 4"
    )
    expected = [
        (0, 4, "missing"),
        (1, 4, "low"),
        (2, 4, "ok"),
        (6, 4, "ok"),
        (7, 4, "high"),
    ]
    assert_result_equals(volume_df.drop("date_ord", "calendar_date"), expected)


def test_market_adjusted_trending_requires_above_market_growth(run):
    rising_clicks = constant_weekly_clicks(425, 449, 1) | {450: 3}
    assert run(
        "market_adjusted_reports", make_product_facts(a=rising_clicks, b=rising_clicks)
    ).isEmpty()
    result_df = run(
        "market_adjusted_reports",
        make_product_facts(a=rising_clicks, b=constant_weekly_clicks(425, 450, 1)),
    )
    expected = [(TREND, 451, "a", 0.75), (UNDER, 451, "b", 0.4375)]
    assert_result_equals(
        result_df.select("report", "week_ord", "part_number", "recent_share"), expected
    )


def test_ties_rank_by_code_point_and_normalization_merges_name_variants(run):
    facts = make_product_facts(
        **{"p": {449: 1, 451: 3}, "P": {449: 1, 451: 3}, "q ": {449: 1, 451: 5}}
    )
    ranks_df = run("trending_ranked_by_mfr", facts).select(
        "part_number", "mfr_rank", "delta_share"
    )
    assert_result_equals(ranks_df, [("q ", 1, 0.5), ("P", 2, 0.25), ("p", 3, 0.25)])
    expected_normalized = [
        ("M", "P", 2, 0, 4, 6, 4, False, 2),
        ("M", "Q", 1, 0, 4, 5, 4, False, 1),
    ]
    assert_result_equals(run("normalized_name_trending", facts), expected_normalized)


def test_rebounding_product_is_flagged_in_both_reports(run):
    result_df = run(
        "flagged_in_both_reports",
        make_product_facts(
            p=constant_weekly_clicks(425, 446, 20)
            | constant_weekly_clicks(447, 449, 0)
            | {450: 30}
        ),
    )
    assert_result_equals(
        result_df.filter(f"date_ord = {MONDAY}"),
        [(MONDAY, "m", "p", 7.5, -30, 30, 5.9008, True)],
    )


def test_range_check_flags_mean_of_10000(run):
    result_df = run(
        "report_range_check", make_product_facts(over={449: 10_000}, under={449: 9_999})
    )
    assert_result_equals(result_df, [("m", "over", 2, 450, 451, 10_000, 0)])


def test_duplicate_row_causes_false_trend_and_appears_in_audit(run):
    facts = [
        *make_product_facts(p={448: 3, 449: 3, 450: 2}),
        make_fact(date_of(450, 2), "m", "p", 2, hours=48),
    ]
    assert_result_equals(
        run("repeated_rows_report_impact", facts), [(TREND, 451, "m", "p", "caused", 8)]
    )
    audit_df = run(
        "fact_quality_audit", [*facts, make_fact(date_of(450, 2), None, "", None)]
    )
    day_audit_df = audit_df.filter(audit_df.date_key == date_of(450, 2)).drop(
        "date_key"
    )
    assert_result_equals(
        day_audit_df, [("usable", 2, 0, 1, 1, 4), ("empty_part", 1, 1, 0, 0, 0)]
    )


def test_fact_loaded_at_6am_cutoff_is_excluded_from_that_days_report(run):
    wednesday = date_of(429, 2)
    facts = [
        *make_product_facts(p={427: 1}),
        make_fact(wednesday, "m", "p", 5, hours=30),
        make_fact(wednesday, "m", "p", 1, hours=54),
    ]
    condition = (
        f"report = '{TREND}' and date_ord - {ordinal_of(wednesday)} between 1 and 3"
    )
    result_df = run("late_rows_report_drift", facts).filter(condition).drop("report")
    thursday = ordinal_of(wednesday) + 1
    assert_result_equals(
        result_df,
        [
            (thursday, 0, 0, 1, 0),
            (thursday + 1, 1, 0, 0, 1),
            (thursday + 2, 1, 0, 0, 0),
        ],
    )


def test_missing_day_hides_trend(run):
    # One click per day, but two on the day after the missing day. Imputing that day gives a 7-day total of eight.
    facts = [
        make_fact(date_of(440, day), "m", "p", 1 + (day == 1)) for day in range(-70, 14)
    ]
    assert run("lost_day_report_impact", facts).isEmpty()
    result_df = run(
        "lost_day_report_impact", [row for row in facts if row[0] != date_of(440)]
    ).filter(f"report = '{TREND}'")
    affected_days = [ordinal_of(date_of(440, day)) for day in range(2, 8)]
    assert_result_equals(
        result_df,
        [
            (
                TREND,
                day,
                "m",
                "p",
                "hidden",
                7,
                0,
                40 if day == affected_days[-1] else 36,
                8,
            )
            for day in affected_days
        ],
    )


def test_click_flows_and_trending_visitor_support(run):
    # Each click is (visitor, hour, part). A gap of exactly 30 minutes still counts as a transition;
    # invalid and anonymous clicks do not count.
    clicks = [
        (1, 0, "a"),
        (1, 0.5, "b"),
        (1, 1.01, "c"),
        (1, 1.02, ""),
        (1, 1.03, "b"),
        (1, 1.03, "b"),
    ]
    clicks += [
        (2, 0, "a"),
        (2, 0, "b"),
        (2, 0.1, "a"),
        (2, 0.2, "c"),
        (None, 0, "a"),
        (None, 0.1, "b"),
    ]
    timestamps = [timestamp_at(date_of(452), hour) for _, hour, _ in clicks]
    click_log = [
        (i, timestamps[i], timestamps[0], visitor, "m", part)
        for i, (visitor, _, part) in enumerate(clicks)
    ] * 2
    flows_df = run(
        "product_click_flows", make_product_facts(b={450: 2}), part_click_log=click_log
    ).drop("from_mfr", "to_mfr")
    expected = [
        ("a", "b", 2, 2, 2 / 3, False, True),
        ("a", "c", 1, 1, 1 / 3, False, False),
    ]
    assert_result_equals(
        flows_df,
        [
            *expected,
            ("b", "a", 1, 1, 1, False, False),
            ("c", "b", 1, 1, 1, False, True),
        ],
    )
    support_df = run(
        "trending_visitor_support",
        make_product_facts(b={450: 2}),
        part_click_log=click_log,
    )
    assert_result_equals(support_df, [("m", "b", 5, 2, 1, 1, 3, False)])
