"""Generate a small random warehouse with a high proportion of edge cases. All names and events are synthetic."""

from __future__ import annotations

import datetime as dt
import random

from tests.support import date_of, make_fact, timestamp_at, weekly_facts

SIMILAR_NAMES = ["Acme", "acme ", "ACME", "Acne"]
MANUFACTURERS = [
    *SIMILAR_NAMES,
    "",
    " ",
    "a/../b",
    "a./b",
    'Q "x", Ltd',
    "Größe",
    "電子",
    "𝒵ed",
    "ｚed",
    None,
]
PARTS = [
    "P1",
    "p1",
    " P1",
    "P11",
    "P2",
    "007",
    "7",
    " ",
    "",
    "µ,1",
    "𝒫1",
    "ß1",
    "line\nbreak",
    "X" * 300,
    None,
]
OWNERS = {1: None, 2: 1, 3: 2, 4: 99, 5: 7, 7: 8, 8: 9, 9: 7, 10: 10, 11: 4}
# Load times in hours from the start of the fact's day. Hour 30 just misses the cutoff of the next day's 06:00 report.
LOAD_HOURS = [26] * 12 + [-50, 3, 29.999, 30, 54, 100, 300, 1500, 9000]
MISSING_DAYS = [date_of(428, 4), date_of(429, 4)]
EXPORT_LINES = [
    "2025-01-02,Acme,P1,3",
    '"2025-01-02","A, ""B""","",""',
    '2025-01-02,"",,"12"',
    "2025-01-02, Acme ,007,",
    "0001-01-01,a,b,9223372036854775807",
    "1582-10-10,a,b,0000000000000000000000001",
    "9999-12-31,a,b,9223372036854775808",
    "0000-01-01,a,b,1",
    "2025-02-29,a,b,x",
    "2025-1-2,a,b,1",
    " 2025-01-02,a,b,1",
    ",,,",
    "",
    "2025-01-02,a,b",
    "2025-01-02,a,b,1,",
    '2025-01-02,a"b,c,1',
    '2025-01-02,"a"b,c,1',
    '2025-01-02,"a,b,1',
    '2025-01-02,"""",𝒫,1',
    "2025-01-02,a,b,+1",
    "2025-01-02,a,b,-1",
    "2025-01-02,a,b,1 ",
    "2025-01-02,a,b,1\n",
    "2025-01-02,a,b,１",
    '2025-01-02,"' + 'x""' * 20_000 + '",b,1',
]


def generate_edge_case_tables(largest: int, seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every table except the date dimension. A few products get daily counts up to ``largest``."""
    rng = random.Random(seed)
    pairs = rng.sample([(mfr, part) for mfr in MANUFACTURERS for part in PARTS], 90)
    facts = [row for pair in pairs for row in _generate_facts(rng, pair, largest)]
    facts += rng.sample(facts, 300)
    facts += [
        make_fact(dt.date(1970, 1, 1), "aCme", "P1", 5),
        make_fact(dt.date(2099, 1, 1), "Acme", "P2", 5),
    ]
    facts += weekly_facts(
        "Acme",
        "rebound",
        dict.fromkeys(range(400, 440), 20) | {440: 0, 441: 1, 442: 0, 443: 30},
    )
    lines = [
        "\N{BYTE ORDER MARK}date_key,mfr_name,part_number,clicks",
        *EXPORT_LINES,
        *EXPORT_LINES[:3],
    ]
    return {
        "mfr_part_aggr": [row for row in facts if row[0] not in MISSING_DAYS],
        "part_click_log": _generate_clicks(rng, pairs),
        "mfr_part_corrections": _generate_corrections(rng, facts),
        "fact_export_lines": [
            (100 + line_no, "shop.csv", line_no, text)
            for line_no, text in enumerate(lines, start=1)
        ],
        "part_catalog": _generate_catalog(rng, pairs),
        "mfr_dim": [
            (mfr_id, name, parent_id)
            for (mfr_id, parent_id), name in zip(
                OWNERS.items(), MANUFACTURERS, strict=False
            )
        ],
    }


def _generate_facts(rng: random.Random, pair: tuple, largest: int) -> list[tuple]:
    density = rng.choice([0.005, 0.03, 0.1, 0.2, 0.5, 1])
    null_rate = rng.choice([0, 0, 0.1, 0.5, 1])
    min_clicks, max_clicks = rng.choice(
        [(1, 1), (0, 2), (0, 9), (-3, 5), (0, 30), (largest - 5, largest), (0, largest)]
    )
    start_day, end_day = rng.choice([(0, 455), (0, 455), (0, 330), (250, 455)])
    rows = []
    for day in range(start_day, end_day):
        if rng.random() < density:
            clicks = (
                largest if rng.random() < 0.003 else rng.randint(min_clicks, max_clicks)
            )
            clicks = None if rng.random() < null_rate else clicks
            rows.append(
                make_fact(date_of(387, day), *pair, clicks, rng.choice(LOAD_HOURS))
            )
    return rows


def _generate_clicks(rng: random.Random, pairs: list[tuple]) -> list[tuple]:
    rows = []
    for click_id in rng.sample(range(-5_000, 5_000), 1_500):
        clicked_at = timestamp_at(
            date_of(452), rng.choice([rng.randint(-2, 30) * 6, rng.uniform(0, 168)])
        )
        if rng.random() < 0.01:
            clicked_at = timestamp_at(dt.date(1969, 12, 31), 23.5)
        received_at = clicked_at + dt.timedelta(
            hours=rng.choice([0, 0, 0, -3, 48, 48.001, 200])
        )
        rows.append(
            (
                click_id,
                clicked_at,
                received_at,
                rng.choice([None, -1, 1, 2, 3, 4]),
                *rng.choice(pairs),
            )
        )
    return rows + rng.choices(rows, k=300)


def _generate_corrections(rng: random.Random, facts: list[tuple]) -> list[tuple]:
    target_keys = [
        (date + dt.timedelta(rng.choice([0, 0, 1])), *pair)
        for date, *pair, _, _ in rng.sample(facts, 60)
    ]
    rows = []
    for correction_id in rng.sample(range(1_000), 150):
        op = rng.choice(["upsert", "upsert", "upsert", "delete", "UPSERT", None])
        issued_at = timestamp_at(date_of(452), rng.randint(0, 3))
        rows.append(
            (
                correction_id,
                issued_at,
                op,
                *rng.choice(target_keys),
                rng.choice([None, 0, 4, 80]),
            )
        )
    return rows + rng.choices(rows, k=30)


def _generate_catalog(rng: random.Random, pairs: list[tuple]) -> list[tuple]:
    non_null_pairs = [pair for pair in pairs if None not in pair]
    successor_ids = [None] * 8 + list(range(70))
    categories = ["resistor", "diode", "", "old/../new", None]
    return [
        (
            product_id,
            *rng.choice(non_null_pairs),
            rng.choice(categories),
            f"item {product_id}",
            rng.choice(successor_ids),
        )
        for product_id in range(60)
    ]
