"""Test that the late-row replay encodes manufacturer names before the shuffle without causing key collisions."""

from __future__ import annotations

import re

import pytest

from partpulse.functions import names
from partpulse.quality.late_rows import late_rows_report_drift
from tests.support import create_dataframe, explain_plan, collect_rows


def test_raw_manufacturer_names_are_not_shuffled(spark, awkward):
    plan = explain_plan(late_rows_report_drift(spark, awkward))
    (raw_name_column,) = re.findall(r"Scan parquet *\nOutput .*(mfr_name#\d+)", plan)
    (shuffle_input,) = re.findall(r"\) Exchange\nInput (.*part_number.*)", plan)
    assert raw_name_column not in re.findall(r"\w+#\d+", shuffle_input)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(date_key.*LessThanOrEqual\(date_key",
        plan,
    )


@pytest.mark.parametrize("rows_for_codes", [0, 3, 100])
def test_manufacturer_encoding_is_one_to_one(spark, monkeypatch, rows_for_codes):
    monkeypatch.setattr(names, "ROWS_FOR_CODES", rows_for_codes)
    # Synthetic names, some of which deliberately resemble encoded values.
    mfr_names = ["Acme", None, "", "0", "1", ":0", ":", " ", "acme ", "電子"]
    df = create_dataframe(
        spark, "mfr_name string, given string", [(name, name) for name in mfr_names * 2]
    )
    rows = collect_rows(names.with_encoded_manufacturers(df))
    assert len(rows) == 2 * len(mfr_names)
    assert len(set(rows)) == len({code for code, _ in rows}) == len(mfr_names)
    assert (None, None) in rows
    assert {name for code, name in rows if code and code.isdigit()} == set(
        mfr_names[:rows_for_codes]
    ) - {None}
