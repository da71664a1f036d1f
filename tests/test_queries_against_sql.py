"""Check that every query with an exact result matches its reference SQL."""

import pytest

from tests.support import assert_same_rows, run_concurrently, run_sql
from viewmill.analytics import queries as analytics
from viewmill.analytics import sql as analytics_sql
from viewmill.dashboard import queries as dashboard
from viewmill.dashboard import sql as dashboard_sql
from viewmill.plans import queries as plans
from viewmill.plans import sql as plans_sql
from viewmill.quality import queries as quality
from viewmill.quality import sql as quality_sql
from viewmill.streaming import queries as streaming
from viewmill.streaming import sql as streaming_sql

REFERENCE_SQL = {
    plans.bronze_to_silver_full: plans_sql.WINDOW_SILVER,
    plans.bronze_to_silver_incremental: plans_sql.APPENDED_EVENTS,
    plans.silver_to_gold_full: plans_sql.WINDOW_GOLD,
    plans.silver_to_gold_incremental: plans_sql.GOLD_IF_NEW,
    plans.full_refresh: plans_sql.GOLD_FROM_WINDOW_OF_LOGS,
    plans.incremental_refresh: plans_sql.GOLD_AFTER_INCREMENT,
    plans.incremental_first_run: plans_sql.GOLD_AFTER_FIRST_RUN,
    plans.incremental_restart_recovery: plans_sql.STATE_AFTER_INCREMENT,
    plans.incremental_run_log: plans_sql.RUN_LOG,
    plans.late_event_sweep: plans_sql.SWEPT_EVENTS,
    plans.backfill_bronze_write: plans_sql.LANDED_DOCUMENTS,
    plans.backfill_silver_upsert: plans_sql.SILVER_WITH_BACKFILL,
    plans.silver_dedup_compaction: plans_sql.COMPACTED_SILVER,
    plans.silver_retention_purge: plans_sql.ROWS_AROUND_PURGE,
    plans.lake_storage_expiry: plans_sql.STORAGE_AFTER_EXPIRY,
    plans.nightly_lake_upkeep: plans_sql.GOLD_DURING_MAINTENANCE,
    plans.dormant_customer_erasure: plans_sql.ERASED_CONTRACTS,
    plans.silver_schema_evolution: plans_sql.TOTALS_BY_FIRMWARE,
    plans.gold_touched_key_upsert: plans_sql.UPSERTED_GOLD,
    plans.gold_recency_rollover: plans_sql.AGED_GOLD,
    plans.gold_version_changes: plans_sql.GOLD_CHANGES,
    plans.gold_from_daily_summaries: plans_sql.GOLD_BY_WINDOW,
    dashboard.gold_serving_view: dashboard_sql.SERVED_GOLD,
    dashboard.gold_adhoc_sql: dashboard_sql.SEGMENT_REACH,
    dashboard.live_dashboard_refresh: dashboard_sql.LIVE_READINGS,
    dashboard.total_customers: dashboard_sql.TOTAL_CUSTOMERS,
    dashboard.segment_distribution: dashboard_sql.SEGMENT_DISTRIBUTION,
    dashboard.watch_time_by_region: dashboard_sql.WATCH_TIME_BY_REGION,
    dashboard.customer_detail_first_page: dashboard_sql.FIRST_PAGE,
    dashboard.customer_detail_all_pages: dashboard_sql.ALL_PAGES,
    dashboard.churn_risk_customers: dashboard_sql.CHURN_RISK_CUSTOMERS,
    dashboard.segment_region_totals: dashboard_sql.SEGMENT_REGION_TOTALS,
    dashboard.top_customers_per_region: dashboard_sql.TOP_CUSTOMERS_PER_REGION,
    dashboard.customer_profile: dashboard_sql.CUSTOMER_PROFILE,
    dashboard.rfm_quintile_scores: dashboard_sql.QUINTILE_SCORES,
    quality.marker_backlog: quality_sql.MARKER_BACKLOG,
    quality.bronze_quarantine: quality_sql.INVALID_LINES,
    quality.quarantine_replay: quality_sql.REPLAYED_LINES,
    quality.bronze_stage_counts: quality_sql.STAGE_COUNTS,
    quality.bronze_schema_drift: quality_sql.SCHEMA_DRIFT,
    quality.bronze_lateness_profile: quality_sql.LATENESS_PROFILE,
    quality.backfill_batch_coverage: quality_sql.BATCH_COVERAGE,
    quality.backfill_silver_reconcile: quality_sql.MISMATCHED_EVENTS,
    quality.silver_partition_profile: quality_sql.PARTITION_PROFILE,
    quality.gold_repeat_inflation: quality_sql.DUPLICATE_INFLATION,
    quality.daily_volume_anomalies: quality_sql.VOLUME_ANOMALIES,
    quality.contract_spelling_splits: quality_sql.CONTRACT_SPELLING_VARIANTS,
    quality.faulty_clock_boxes: quality_sql.FAULTY_CLOCKS,
    analytics.rolling_week_activity: analytics_sql.ROLLING_WEEK_ACTIVITY,
    analytics.active_customers_daily: analytics_sql.ACTIVE_CUSTOMERS_DAILY,
    analytics.cohort_retention_weekly: analytics_sql.COHORT_RETENTION,
    analytics.weekly_customer_flow: analytics_sql.WEEKLY_CUSTOMER_FLOW,
    analytics.watch_time_decline: analytics_sql.WATCH_TIME_DECLINE,
    analytics.customer_survival_curve: analytics_sql.SURVIVAL_CURVE,
    analytics.customer_region_history: analytics_sql.REGION_HISTORY,
    analytics.activity_streaks: analytics_sql.ACTIVITY_STREAKS,
    analytics.segment_transitions: analytics_sql.SEGMENT_TRANSITIONS,
    analytics.segment_daily_history: analytics_sql.SEGMENT_DAILY_HISTORY,
    analytics.segment_mix_projection: analytics_sql.SEGMENT_MIX_PROJECTION,
    analytics.viewing_sessions: analytics_sql.VIEWING_SESSIONS,
    analytics.session_app_flows: analytics_sql.SESSION_APP_FLOWS,
    analytics.hourly_watch_load: analytics_sql.HOURLY_WATCH_LOAD,
    analytics.peak_concurrent_devices: analytics_sql.PEAK_CONCURRENT_DEVICES,
    analytics.simultaneous_device_use: analytics_sql.SIMULTANEOUS_DEVICE_USE,
    analytics.peak_hour_profile: analytics_sql.PEAK_HOUR_PROFILE,
    analytics.app_share_by_segment: analytics_sql.APP_SHARE_BY_SEGMENT,
    analytics.duration_percentiles: analytics_sql.DURATION_PERCENTILES,
    analytics.watch_time_concentration: analytics_sql.WATCH_TIME_CONCENTRATION,
    analytics.household_resolution: analytics_sql.HOUSEHOLDS,
    analytics.household_rfm: analytics_sql.HOUSEHOLD_RFM,
    analytics.sharing_ring_distance: analytics_sql.SHARING_RING_DISTANCE,
    streaming.stream_bronze_to_silver: streaming_sql.FIRST_LANDED_EVENTS,
    streaming.stream_watermarked_silver: streaming_sql.ON_TIME_EVENTS,
    streaming.stream_late_line_routing: streaming_sql.LATE_LINES,
    streaming.stream_gold_upsert: streaming_sql.CURRENT_GOLD,
    streaming.stream_bronze_to_dashboard: streaming_sql.DASHBOARD_TOTALS,
    streaming.stream_region_windows: streaming_sql.REGION_WINDOWS,
    streaming.stream_sliding_week: streaming_sql.SLIDING_WEEK,
    streaming.stream_customer_visits: streaming_sql.CUSTOMER_VISITS,
    streaming.stream_new_devices: streaming_sql.NEW_DEVICES,
    streaming.stream_inactivity_alerts: streaming_sql.INACTIVITY_ALERTS,
    streaming.stream_win_backs: streaming_sql.WIN_BACKS,
}


@pytest.fixture(scope="module")
def results(spark, data_dir, selected):
    return run_concurrently(
        lambda query: query(spark, data_dir).toArrow(), selected("query")
    )


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results, data_dir, query):
    assert_same_rows(results[query].result(), run_sql(data_dir, REFERENCE_SQL[query]))
