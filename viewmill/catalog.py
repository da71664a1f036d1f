"""Registry of the reports and streaming jobs that can be run on a lake by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from viewmill.analytics import (
    engagement,
    estimates,
    flows,
    households,
    playback,
    segment_history,
    usage,
)
from viewmill.dashboard import charts, scorecards
from viewmill.functions.clock import Period
from viewmill.models import (
    anomalies,
    clusters,
    demand,
    lifetime,
    outlook,
    recommendations,
    tastes,
)
from viewmill.plans import gold, maintenance, silver, summaries
from viewmill.quality import drift, feed, senders
from viewmill.quality import silver as silver_health
from viewmill.sources.lake import Lake
from viewmill.streaming.alerts import InactivityAlerts, NewDeviceAlerts, WinBacks
from viewmill.streaming.gold import DashboardStream, GoldStream
from viewmill.streaming.ingest import (
    LateLineRouter,
    SilverStream,
    WatermarkedSilverStream,
)
from viewmill.streaming.job import StreamJob
from viewmill.streaming.visits import CustomerVisits
from viewmill.streaming.windows import RegionWindows, SlidingWeek

# A report takes a lake and a reporting period, whose last day is the as-of date ("today").
Report = Callable[[Lake, Period], DataFrame]


def _gold_report(chart: Callable[[DataFrame], DataFrame]) -> Report:
    return lambda lake, period: chart(gold.gold_as_of(lake, period.last))


def _bronze_report(monitor: Callable[[DataFrame], DataFrame]) -> Report:
    return lambda lake, period: monitor(lake.bronze.read(period.first, period.last))


def _silver_report(analysis: Callable[[DataFrame], DataFrame]) -> Report:
    return lambda lake, period: analysis(lake.silver.read())


def _as_of_report(analysis: Callable[..., DataFrame]) -> Report:
    return lambda lake, period: analysis(lake.silver.read(), period.last)


def _period_report(analysis: Callable[..., DataFrame]) -> Report:
    return lambda lake, period: analysis(lake.silver.read(), period)


REPORTS: dict[str, Report] = {
    "total_customers": _gold_report(charts.total_customers),
    "segment_distribution": _gold_report(charts.segment_distribution),
    "watch_time_by_region": _gold_report(charts.watch_time_by_region),
    "customer_detail_first_page": _gold_report(charts.first_page),
    "customer_detail_all_pages": _gold_report(charts.all_pages),
    "churn_risk_customers": _gold_report(charts.churn_risk_customers),
    "segment_region_totals": _gold_report(charts.segment_region_totals),
    "top_customers_per_region": _gold_report(charts.top_customers_per_region),
    "customer_profile": _silver_report(scorecards.customer_profile),
    "rfm_quintile_scores": _as_of_report(scorecards.quintile_scores),
    "gold_version_changes": lambda lake, period: gold.get_latest_changes(lake),
    "gold_from_daily_summaries": lambda lake, period: summaries.build_gold_by_window(
        lake.summaries, period.last
    ),
    "incremental_run_log": lambda lake, period: silver.read_increment_log(lake),
    "bronze_stage_counts": _bronze_report(feed.stage_counts),
    "bronze_lateness_profile": _bronze_report(feed.lateness_profile),
    "bronze_schema_drift": _bronze_report(drift.schema_drift),
    "silver_partition_profile": _silver_report(silver_health.partition_profile),
    "gold_repeat_inflation": _as_of_report(silver_health.repeat_inflation),
    "daily_volume_anomalies": _period_report(silver_health.volume_anomalies),
    "contract_spelling_splits": _as_of_report(senders.spelling_splits),
    "faulty_clock_boxes": _silver_report(senders.faulty_clocks),
    "rolling_week_activity": _period_report(engagement.rolling_week_activity),
    "active_customers_daily": _period_report(engagement.active_customers_daily),
    "cohort_retention_weekly": _period_report(engagement.cohort_retention_weekly),
    "weekly_customer_flow": _period_report(engagement.weekly_customer_flow),
    "watch_time_decline": _as_of_report(engagement.watch_time_decline),
    "customer_survival_curve": _period_report(engagement.survival_curve),
    "customer_region_history": _period_report(engagement.region_history),
    "activity_streaks": _period_report(engagement.activity_streaks),
    "segment_transitions": _as_of_report(segment_history.segment_transitions),
    "segment_daily_history": _period_report(segment_history.segment_daily_history),
    "segment_mix_projection": _as_of_report(segment_history.segment_mix_projection),
    "storage_inventory": lambda lake, period: maintenance.count_rows_by_layer(lake),
    "viewing_sessions": _silver_report(playback.viewing_sessions),
    "session_app_flows": _silver_report(flows.session_app_flows),
    "hourly_watch_load": _period_report(playback.hourly_watch_load),
    "peak_concurrent_devices": _period_report(playback.peak_concurrent_devices),
    "simultaneous_device_use": _silver_report(playback.simultaneous_device_use),
    "peak_hour_profile": _period_report(usage.peak_hour_profile),
    "app_share_by_segment": _as_of_report(usage.app_share_by_segment),
    "duration_percentiles": _silver_report(usage.duration_percentiles),
    "watch_time_concentration": _silver_report(usage.watch_time_concentration),
    "household_resolution": _silver_report(households.resolve_households),
    "household_rfm": _as_of_report(households.household_rfm),
    "sharing_ring_distance": _silver_report(households.sharing_ring_distance),
    "approx_gold_counts": _as_of_report(estimates.approximate_gold),
    "approx_reach_rollup": lambda lake, period: estimates.reach_rollup(
        lake.reach, period
    ),
    "approx_rfm_cut_points": _as_of_report(estimates.rfm_cut_points),
    "approx_heavy_senders": _silver_report(estimates.heavy_senders),
    "approx_app_audience_overlap": _silver_report(estimates.app_audience_overlap),
    "churn_prediction": _period_report(outlook.predict_churn),
    "next_week_watch_time": _period_report(outlook.predict_watch_time),
    "behaviour_clusters": _period_report(clusters.behaviour_clusters),
    "region_demand_forecast": _period_report(demand.forecast_last_week),
    "app_recommendations": _period_report(recommendations.recommend_apps),
    "lookalike_customers": _silver_report(tastes.lookalikes),
    "customer_lifetime_value": _period_report(lifetime.lifetime_value),
    "account_anomaly_scores": _silver_report(anomalies.anomaly_scores),
}

STREAMS: dict[str, Callable[[Lake, Period], StreamJob]] = {
    "silver": lambda lake, period: SilverStream(lake.streams / "silver", lake.silver),
    "watermarked_silver": lambda lake, period: WatermarkedSilverStream(
        lake.streams / "watermarked_silver", lake.silver, period.start
    ),
    "late_lines": lambda lake, period: LateLineRouter(lake.streams / "late_lines"),
    "region_windows": lambda lake, period: RegionWindows(
        lake.streams / "region_windows"
    ),
    "visits": lambda lake, period: CustomerVisits(lake.streams / "visits"),
    "win_backs": lambda lake, period: WinBacks(
        lake.streams / "win_backs", lake.gold.read(), period.start
    ),
    "gold": lambda lake, period: GoldStream(lake.follower("gold")),
    "dashboard": lambda lake, period: DashboardStream(lake.follower("dashboard")),
    "sliding_week": lambda lake, period: SlidingWeek(lake.follower("sliding_week")),
    "new_devices": lambda lake, period: NewDeviceAlerts(lake.follower("new_devices")),
    "inactivity": lambda lake, period: InactivityAlerts(
        lake.follower("inactivity"), period.first
    ),
}
