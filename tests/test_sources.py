"""Test the supported storage layouts for input tables."""

from __future__ import annotations

import re

import pytest

from partpulse.plans.reports import trending_week
from partpulse.sources.schemas import DATES, FACTS, SCHEMAS
from partpulse.streaming.reports import stream_weekly_reports
from tests.support import (
    add_file,
    calendar_rows,
    date_of,
    create_dataframe,
    explain_plan,
    collect_rows,
)


@pytest.fixture
def facts(spark):
    """Return facts with a narrower clicks type than the declared schema and no load timestamps."""
    rows = [
        (date_of(week), "m", "p", clicks)
        for week, clicks in {400: 99, 449: 1, 450: 2}.items()
    ]
    return create_dataframe(
        spark, "date_key date, mfr_name string, part_number string, clicks int", rows
    )


def test_date_partitioned_facts_support_partition_pruning_and_streaming(
    spark, tmp_path, facts
):
    add_file(tmp_path, DATES, calendar_rows())
    facts.write.partitionBy("date_key").parquet(str(tmp_path / f"{FACTS}.parquet"))
    trending_df = trending_week(spark, str(tmp_path))
    assert re.search(
        rf"PartitionFilters: .*>= {date_of(425)}", explain_plan(trending_df)
    )
    for report_df in (trending_df, stream_weekly_reports(spark, str(tmp_path))):
        assert collect_rows(report_df.select("clicks_this_week")) == [(2,)]


def test_catalog_tables_support_batch_and_streaming_reads(spark, facts):
    spark.sql("CREATE NAMESPACE shop")
    facts.write.saveAsTable(f"shop.{FACTS}")
    create_dataframe(spark, SCHEMAS[DATES], calendar_rows()).write.saveAsTable(
        f"shop.{DATES}"
    )
    for run_report in (trending_week, stream_weekly_reports):
        assert collect_rows(
            run_report(spark, "catalog:shop").select("clicks_this_week")
        ) == [(2,)]
