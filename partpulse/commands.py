"""Registry of jobs and queries by name. Each function takes a SparkSession and the input table source first."""

from __future__ import annotations

from collections.abc import Callable

from partpulse.analysis import (
    blind_spots,
    calibration,
    catalog_links,
    drilldown,
    estimates,
    flows,
    listings,
    rankings,
    rollups,
    slow_shifts,
    variants,
)
from partpulse.jobs import (
    backfill,
    catch_up,
    closing,
    compaction,
    delivery,
    fact_tables,
    nightly,
    restatement,
    snapshot,
)
from partpulse.models import outlook, shapes, traffic
from partpulse.plans import measures, reports
from partpulse.quality import agreement, inputs, late_rows, lost_days, repeated_rows
from partpulse.streaming import alerts, clicks, overrides
from partpulse.streaming import reports as streamed_reports


def index_by_name(*functions: Callable) -> dict[str, Callable]:
    """Return the functions in a dict keyed by function name."""
    return {function.__name__: function for function in functions}


# Scheduled jobs that maintain the report tables in an output folder.
JOBS = index_by_name(
    snapshot.rebuild_daily_reports,
    snapshot.rebuild_with_click_log,
    backfill.backfill_days,
    backfill.backfill_weeks,
    catch_up.catch_up_days,
    nightly.run_night,
    restatement.restate_daily_reports,
    restatement.restate_weekly_reports,
)

# Queries that require no additional arguments and return a DataFrame.
QUERIES = index_by_name(
    reports.underperforming_day,
    reports.trending_day,
    reports.underperforming_week,
    reports.trending_week,
    measures.weekly_pair_clicks,
    measures.rolling_7d_clicks,
    measures.history_baselines,
    measures.recent_buckets_28d,
    measures.recent_calendar_weeks,
    measures.pair_scores_day,
    backfill.daily_backfill,
    backfill.weekly_backfill,
    catch_up.daily_history_catch_up,
    closing.weekly_close,
    compaction.fact_history_compaction,
    delivery.mfr_report_export,
    fact_tables.fact_export_load,
    fact_tables.clean_fact_table,
    fact_tables.fact_corrections_merge,
    nightly.nightly_report_append,
    restatement.daily_report_restatement,
    restatement.weekly_report_restatement,
    snapshot.daily_snapshot,
    snapshot.click_log_to_reports,
    agreement.daily_weekly_agreement,
    inputs.calendar_validation,
    inputs.as_of_window_coverage,
    inputs.fact_quality_audit,
    inputs.daily_volume_monitor,
    inputs.report_range_check,
    late_rows.late_rows_report_drift,
    lost_days.lost_day_report_impact,
    repeated_rows.repeated_rows_report_impact,
    blind_spots.silent_pairs,
    blind_spots.new_pairs,
    calibration.trend_follow_through,
    calibration.rule_parameter_sweep,
    calibration.trending_significance,
    catalog_links.uncatalogued_pair_matching,
    catalog_links.replacement_chain_demand,
    drilldown.flagged_pair_details,
    drilldown.trending_visitor_support,
    drilldown.year_over_year_check,
    flows.product_click_flows,
    estimates.approx_active_products,
    estimates.approx_weekly_click_quantiles,
    estimates.approx_leading_products,
    estimates.sampled_report_sizes,
    listings.flagged_in_both_reports,
    listings.daily_report_changes,
    listings.flag_episodes,
    listings.weekly_status_transitions,
    listings.alerts_with_cooldown,
    rankings.trending_ranked_by_mfr,
    rankings.underperforming_still_falling,
    rankings.mfr_change_drivers,
    rankings.flags_by_demand_class,
    rollups.mfr_weekly_scorecard,
    rollups.mfr_and_category_reports,
    rollups.owner_group_trending,
    slow_shifts.demand_slopes,
    slow_shifts.cumulative_decline_alarms,
    slow_shifts.demand_change_points,
    variants.zero_filled_reports,
    variants.market_adjusted_reports,
    variants.median_based_trending,
    variants.normalized_name_trending,
    variants.sigma_clipped_baseline,
    outlook.next_week_forecast,
    outlook.trend_persistence_model,
    outlook.underperformance_early_warning,
    shapes.similar_demand_neighbours,
    shapes.demand_shape_clusters,
    traffic.automated_traffic_scoring,
    traffic.trending_without_automated_traffic,
    alerts.stream_threshold_alerts,
    clicks.stream_click_rollup,
    clicks.stream_mfr_sliding_clicks,
    overrides.stream_corrections_upsert,
    streamed_reports.stream_weekly_reports,
)
