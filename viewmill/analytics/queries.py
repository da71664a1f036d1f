"""Analytics queries over an export's silver table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from viewmill.analytics import (
    engagement,
    estimates,
    flows,
    households,
    playback,
    segment_history,
    usage,
)
from viewmill.functions.clock import Period
from viewmill.sources.export import LOGGED_PERIOD, TODAY, Export, Sandbox


def rolling_week_activity(
    spark: SparkSession, data_dir: str, period: Period = LOGGED_PERIOD
) -> DataFrame:
    """Return rolling seven-day metrics per contract and active day."""
    return engagement.rolling_week_activity(_read_events(spark, data_dir), period)


def active_customers_daily(
    spark: SparkSession, data_dir: str, period: Period = LOGGED_PERIOD
) -> DataFrame:
    """Return daily, weekly and monthly active contract counts and stickiness for each day."""
    return engagement.active_customers_daily(_read_events(spark, data_dir), period)


def cohort_retention_weekly(
    spark: SparkSession, data_dir: str, period: Period = LOGGED_PERIOD
) -> DataFrame:
    """Return the weekly cohort retention matrix."""
    return engagement.cohort_retention_weekly(_read_events(spark, data_dir), period)


def weekly_customer_flow(
    spark: SparkSession, data_dir: str, period: Period = LOGGED_PERIOD
) -> DataFrame:
    """Count new, retained, returned and lapsed contracts per week."""
    return engagement.weekly_customer_flow(_read_events(spark, data_dir), period)


def watch_time_decline(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return contracts whose watch time in the last four weeks is at most half that of the prior four."""
    return engagement.watch_time_decline(_read_events(spark, data_dir), today)


def customer_survival_curve(
    spark: SparkSession, data_dir: str, period: Period = LOGGED_PERIOD
) -> DataFrame:
    """Estimate the share of contracts retained beyond each tenure."""
    return engagement.survival_curve(_read_events(spark, data_dir), period)


def customer_region_history(
    spark: SparkSession, data_dir: str, period: Period = LOGGED_PERIOD
) -> DataFrame:
    """Return each contract's region history with validity ranges."""
    return engagement.region_history(_read_events(spark, data_dir), period)


def activity_streaks(
    spark: SparkSession, data_dir: str, period: Period = LOGGED_PERIOD
) -> DataFrame:
    """Return each contract's longest streak, current streak and longest inactivity gap."""
    return engagement.activity_streaks(_read_events(spark, data_dir), period)


def segment_transitions(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return customer segment transitions between the end of the previous month and `today`."""
    return segment_history.segment_transitions(_read_events(spark, data_dir), today)


def segment_daily_history(
    spark: SparkSession, data_dir: str, period: Period = LOGGED_PERIOD
) -> DataFrame:
    """Return the segment distribution as of each day in the period."""
    return segment_history.segment_daily_history(_read_events(spark, data_dir), period)


def segment_mix_projection(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Forecast the size of each segment over the next twelve weeks."""
    return segment_history.segment_mix_projection(_read_events(spark, data_dir), today)


def viewing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize viewings per device using a 30-minute inactivity gap."""
    return playback.viewing_sessions(_read_events(spark, data_dir))


def session_app_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session entry apps, app-to-app transitions and exit apps."""
    return flows.session_app_flows(_read_events(spark, data_dir))


def hourly_watch_load(
    spark: SparkSession, data_dir: str, period: Period = LOGGED_PERIOD
) -> DataFrame:
    """Return watch time per region and clock hour, splitting viewings at hour boundaries."""
    return playback.hourly_watch_load(_read_events(spark, data_dir), period)


def peak_concurrent_devices(
    spark: SparkSession, data_dir: str, period: Period = LOGGED_PERIOD
) -> DataFrame:
    """Return the peak number of concurrent devices per region and day."""
    return playback.peak_concurrent_devices(_read_events(spark, data_dir), period)


def simultaneous_device_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contracts with concurrent playback on multiple devices, a sign of account sharing."""
    return playback.simultaneous_device_use(_read_events(spark, data_dir))


def peak_hour_profile(
    spark: SparkSession, data_dir: str, period: Period = LOGGED_PERIOD
) -> DataFrame:
    """Return heat map data for viewing starts by region, weekday and hour."""
    return usage.peak_hour_profile(_read_events(spark, data_dir), period)


def app_share_by_segment(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return each app's share of usage within each segment."""
    return usage.app_share_by_segment(_read_events(spark, data_dir), today)


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact percentiles and outliers of viewing duration per app."""
    return usage.duration_percentiles(_read_events(spark, data_dir))


def watch_time_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return watch time per contract decile."""
    return usage.watch_time_concentration(_read_events(spark, data_dir))


def household_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group contracts into households linked by shared devices, directly or transitively."""
    return households.resolve_households(_read_events(spark, data_dir))


def household_rfm(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return the RFM metrics and segment of each household."""
    return households.household_rfm(_read_events(spark, data_dir), today)


def sharing_ring_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shared-device hops from each contract to the nearest contract with at least ten devices."""
    return households.sharing_ring_distance(_read_events(spark, data_dir))


def approx_gold_counts(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Build gold over the full history with approximate device and active-day counts."""
    return estimates.approximate_gold(_read_events(spark, data_dir), today)


def approx_reach_rollup(
    spark: SparkSession, data_dir: str, period: Period = LOGGED_PERIOD
) -> DataFrame:
    """Estimate distinct contracts over 1, 7 and 30 days, by region and overall, from stored daily sketches."""
    sandbox = Sandbox(spark, data_dir)
    estimates.write_reach_sketches(
        sandbox.lake.reach, sandbox.export.silver_events(), period
    )
    return estimates.reach_rollup(sandbox.lake.reach, period)


def approx_rfm_cut_points(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Estimate recency, frequency and watch time quantiles for setting segment thresholds."""
    return estimates.rfm_cut_points(_read_events(spark, data_dir), today)


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter contracts and MAC addresses by estimated event count."""
    return estimates.heavy_senders(_read_events(spark, data_dir))


def approx_app_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of apps."""
    return estimates.app_audience_overlap(_read_events(spark, data_dir))


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return Export(spark, data_dir).silver_events()
