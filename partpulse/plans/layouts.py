"""Names and schemas of the four report tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from partpulse.functions.columns import conform_to_schema
from partpulse.plans.rules import TRENDING, UNDERPERFORMING, ReportRule
from partpulse.sources.calendar import Calendar


@dataclass(frozen=True)
class Grain:
    """The time grain of a report: daily or weekly."""

    name: str
    ordinal: str
    labels: str


DAY = Grain("day", "date_ord", "year smallint, calendar_date date, date_ord int")
WEEK = Grain("week", "week_ord", "year smallint, week_desc string, week_ord int")


@dataclass(frozen=True)
class MetricTypes:
    """The data types of a report's metric columns."""

    fraction: str
    count: str


PUBLISHED_TYPES = MetricTypes("decimal(8,4)", "int")
WIDE_TYPES = MetricTypes("decimal(24,4)", "bigint")


@dataclass(frozen=True)
class ReportLayout:
    """A report's table definition: name prefix, baseline column names and report-specific metrics."""

    rule: ReportRule
    table_prefix: str
    mean: str
    stdev: str
    figures: str

    def table_name(self, grain: Grain) -> str:
        """Return the name of the daily or weekly table."""
        return f"{self.table_prefix}_{grain.name}"

    def schema(self, grain: Grain, width: MetricTypes = PUBLISHED_TYPES) -> str:
        """Return the DDL schema of the daily or weekly table."""
        return _build_schema(grain, width, self.mean, self.stdev, self.figures)

    def own_rows(
        self, combined: DataFrame, grain: Grain, width: MetricTypes = PUBLISHED_TYPES
    ) -> DataFrame:
        """Filter ``to_combined_schema`` output to this report and cast it to the table schema. Fails on overflow."""
        renamed = combined.withColumnsRenamed(
            {"historic_mean": self.mean, "historic_stdev": self.stdev}
        )
        return conform_to_schema(
            renamed.filter(self.rule.applies), self.schema(grain, width)
        )

    def as_labelled(self, table: DataFrame) -> DataFrame:
        """Reverse ``own_rows`` by restoring the shared baseline column names and the ``report`` column."""
        renamed = table.withColumnsRenamed(
            {self.mean: "historic_mean", self.stdev: "historic_stdev"}
        )
        return renamed.withColumn("report", lit(self.rule.report))


UNDERPERFORMING_LAYOUT = ReportLayout(
    UNDERPERFORMING,
    "poor_performing_parts_by_mfr",
    mean="historic_mean_clicks_per_week",
    stdev="historic_stdev_per_week",
    figures="recent_mean_clicks_per_week {fraction}, recent_drop_in_clicks {count}",
)
TRENDING_LAYOUT = ReportLayout(
    TRENDING,
    "trending_parts_by_mfr",
    mean="historic_mean_clicks",
    stdev="historic_std_dev",
    figures="clicks_this_week {count}, delta_more_than_one_stddev {fraction}",
)
LAYOUTS = (UNDERPERFORMING_LAYOUT, TRENDING_LAYOUT)


def to_combined_schema(
    reports: DataFrame, calendar: Calendar, grain: Grain, as_of: Span
) -> DataFrame:
    """Add the ``combined_schema`` columns to report rows: calendar labels and metrics under their published names."""
    is_underperforming = UNDERPERFORMING.applies
    is_trending = TRENDING.applies
    return calendar.with_labels(reports, grain.ordinal, as_of).withColumns(
        {
            "recent_mean_clicks_per_week": when(
                is_underperforming, col("recent_value")
            ),
            "recent_drop_in_clicks": when(is_underperforming, col("recent_drop")),
            "clicks_this_week": when(is_trending, col("recent_clicks")),
            "delta_more_than_one_stddev": when(is_trending, col("margin")),
        }
    )


def combined_schema(grain: Grain, width: MetricTypes = PUBLISHED_TYPES) -> str:
    """Return one DDL schema for both reports. Metrics that do not apply to a row's ``report`` are null."""
    metrics_ddl = ", ".join(layout.figures for layout in LAYOUTS)
    return "report string, " + _build_schema(
        grain, width, "historic_mean", "historic_stdev", metrics_ddl
    )


def _build_schema(
    grain: Grain, width: MetricTypes, mean_col: str, stdev_col: str, metrics_ddl: str
) -> str:
    return (
        f"{grain.labels}, mfr_name string, part_number string, {mean_col} {width.fraction}, {stdev_col} {width.fraction}, "
        f"confidence int, {metrics_ddl.format(fraction=width.fraction, count=width.count)}, confidence_met boolean"
    )
