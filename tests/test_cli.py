"""Tests for the command-line interface."""

from __future__ import annotations

from decimal import Decimal

import pytest

from partpulse import cli
from partpulse.commands import JOBS, QUERIES
from partpulse.periods import Span
from tests.support import collect_rows, weekly_facts, write_warehouse


@pytest.fixture
def source(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return write_warehouse(
        tmp_path, mfr_part_aggr=weekly_facts("Acme", "P1", {428: 1, 429: 5})
    )


def test_every_command_prints_help(capsys):
    parser = cli.build_parser()
    for name in JOBS | QUERIES:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--source" in capsys.readouterr().out


def test_options_are_parsed_to_parameter_types():
    command = (
        "rule_parameter_sweep --source s --weeks 3..9 --lookbacks 6 9 --multipliers 2.5"
    )
    args = cli.build_parser().parse_args(command.split())
    assert (args.weeks, args.lookbacks, args.multipliers) == (
        Span(3, 9),
        [6, 9],
        [Decimal("2.5")],
    )


def test_boolean_parameter_is_parsed_as_flag():
    argv = ["rebuild_with_click_log", "--source", "s", "--output", "o"]
    assert [
        cli.build_parser().parse_args(argv + flag).people_only
        for flag in ([], ["--people-only"])
    ] == [False, True]


def test_reversed_range_is_rejected(capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["backfill_days", "--source", "s", "--output", "o", "--days", "9..3"])
    assert "invalid span" in capsys.readouterr().err


def test_job_writes_output_tables(spark, source, output):
    cli.main(
        ["backfill_weeks", "--source", source, "--output", output, "--weeks", "430"]
    )
    assert (
        spark.read.parquet(f"{output}/trending_parts_by_mfr_week").first().week_ord
        == 430
    )


def test_query_result_is_printed_or_saved(spark, source, output, capsys):
    argv = ["trending_day", "--source", source, "--as-of", "2025-03-31"]
    cli.main(argv)
    assert "Acme" in capsys.readouterr().out
    cli.main([*argv, "--save", output])
    assert collect_rows(spark.read.parquet(output).select("clicks_this_week")) == [(5,)]
