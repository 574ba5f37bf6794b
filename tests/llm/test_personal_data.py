"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

from __future__ import annotations

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from partpulse.llm.corpus import read_table
from partpulse.llm.personal_data import BASE_KINDS, find_personal_data, find_pii_spans
from partpulse.llm.queries import personal_data_findings
from tests.llm.support import collect_sorted, create_docs_with_ids

FRAGMENTS = [
    *"@.+- ()a_é\n٣",
    "1",
    "25",
    "256",
    "007",
    "1.2",
    "b.c",
    "4111111111111111",
    "4111 ",
    "555-0100",
    "+1 ",
]


def digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_terms = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(digits(value)))
    )
    return (
        14 <= len(digits(value)) <= 19
        and sum(n - 9 if n > 9 else n for n in luhn_terms) % 10 == 0
    )


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 10 <= len(digits(value)) <= 15),
}


def reference_pii_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=5, max_size=40).map("".join))
def test_anchor_expansion_matches_regex_scan(text):
    assert [
        span for span in find_pii_spans(text) if span.kind in BASE_KINDS
    ] == reference_pii_spans(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("a@b.c@d.e", [("email", "a@b.c")]),
        ("999.1.2.3.4 and 1.2.3.4.5.6.7.8", [("ip", "1.2.3.4"), ("ip", "5.6.7.8")]),
        (
            "4111-1111-1111-1111 4, or 4111 1111 1111 1111",
            [("card", "4111 1111 1111 1111")],
        ),
        (
            "(see HTTPS://example.org/u/7?x=y).",
            [("url", "HTTPS://example.org/u/7?x=y")],
        ),
        ("http:// alone", []),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32 NOW",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("IBAN: GB83 WEST 1234 5698 7654 32", []),
        ("Account no. 12-345678, not subaccount 12345678", [("account", "12-345678")]),
        (
            'db_password = "made-up-1" but the secret: patience',
            [("secret", "made-up-1")],
        ),
        ("key AKIA" + "X" * 16, [("secret", "AKIA" + "X" * 16)]),
    ],
)
def test_detects_expected_span_boundaries(text, expected):
    assert [
        (kind, text[start:end]) for kind, start, end in find_pii_spans(text)
    ] == expected


@pytest.mark.parametrize(
    "unit", ["1", "0.", "a@", "+1 ", "a", "http://", "token=", "iban "]
)
def test_detects_pii_after_long_run_of_anchors(unit):
    text = unit * 100_000 + "\nx@y.z"
    assert find_pii_spans(text)[-1] == ("email", len(text) - 5, len(text))


def test_spans_use_code_point_offsets_and_overlaps_are_redacted_once(spark):
    texts = ["😀 to me@10.0.0.1, call +1 (555) 555-0100", None]
    pii_row, null_row = collect_sorted(
        find_personal_data(create_docs_with_ids(spark, texts))
    )
    assert [tuple(span) for span in pii_row.pii_spans] == [
        ("email", 5, 16),
        ("ip", 8, 16),
        ("phone", 23, 40),
    ]
    assert pii_row.redacted == "😀 to [EMAIL], call [PHONE]"
    assert (null_row.pii_spans, null_row.redacted) == ([], "")


def test_sample_findings_match_regex_scan(spark, sample):
    for row in (
        personal_data_findings(spark, sample)
        .join(read_table(spark, sample, "documents"), "doc_id")
        .collect()
    ):
        spans = reference_pii_spans(row.text or "")
        span_strings = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in BASE_KINDS
        )
        assert set(span_strings) <= set(row.spans.split(","))
