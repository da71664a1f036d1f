"""Queries that replay an export through each streaming job, restarting the job after every batch.

Each query returns the job's final stored output.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from viewmill.functions.clock import Period, midnight
from viewmill.operators.rfm import segment_customers
from viewmill.sources.export import FEED_NOW, FEED_TODAY, LOGGED_PERIOD, TODAY, Sandbox
from viewmill.sources.progress import BRONZE_TO_SILVER, LATENESS_ALLOWANCE
from viewmill.streaming.alerts import InactivityAlerts, NewDeviceAlerts, WinBacks
from viewmill.streaming.gold import DashboardStream, GoldStream
from viewmill.streaming.ingest import (
    LateLineRouter,
    SilverStream,
    WatermarkedSilverStream,
)
from viewmill.streaming.job import StreamJob, replay
from viewmill.streaming.visits import CustomerVisits
from viewmill.streaming.windows import RegionWindows, SlidingWeek


def stream_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver from the live feed, keeping only the first-landed version of each event."""
    sandbox = Sandbox(spark, data_dir)
    return _run_replay(
        sandbox, SilverStream(sandbox.lake.streams / "silver", sandbox.lake.silver)
    )


def stream_watermarked_silver(
    spark: SparkSession, data_dir: str, now: datetime = FEED_NOW
) -> DataFrame:
    """Resume from the stored marker with a ten-minute watermark and return the events appended to silver."""
    sandbox = Sandbox(spark, data_dir).with_silver().with_markers()
    lake = sandbox.lake
    since = lake.markers.load(BRONZE_TO_SILVER, now) - LATENESS_ALLOWANCE
    job = WatermarkedSilverStream(lake.streams / "silver", lake.silver, since)
    files_before = lake.silver.files()
    replay(sandbox.export.bronze_lines(), "landed_at", job.catch_up)
    return lake.silver.read_files(lake.silver.files() - files_before).drop(
        "ingested_at"
    )


def stream_late_line_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late lines: those at least ten minutes behind the latest event that landed before them."""
    sandbox = Sandbox(spark, data_dir)
    return _run_replay(sandbox, LateLineRouter(sandbox.lake.streams / "late_lines"))


def stream_gold_upsert(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the all-history gold table, updated incrementally from the silver stream."""
    sandbox = Sandbox(spark, data_dir)
    return _run_replay(sandbox, GoldStream(sandbox.lake.streams / "gold"), today)


def stream_bronze_to_dashboard(
    spark: SparkSession, data_dir: str, today: date = FEED_TODAY
) -> DataFrame:
    """Return totals per region and segment by chaining the bronze-to-silver and silver-to-dashboard streams."""
    sandbox = Sandbox(spark, data_dir)
    lake = sandbox.lake
    silver_job = SilverStream(lake.streams / "silver", lake.silver)
    dashboard_job = DashboardStream(lake.follower("dashboard"))

    def catch_up(lines: DataFrame) -> None:
        silver_job.catch_up(lines)
        dashboard_job.follow(lake).awaitTermination()

    replay(sandbox.export.bronze_lines(), "landed_at", catch_up)
    return dashboard_job.result(today)


def stream_region_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event count, distinct customers and watch time per region and five-minute event-time window."""
    sandbox = Sandbox(spark, data_dir)
    return _run_replay(sandbox, RegionWindows(sandbox.lake.streams / "region_windows"))


def stream_sliding_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event count and watch time per region for the seven-day window ending on each day."""
    sandbox = Sandbox(spark, data_dir)
    return _run_replay(sandbox, SlidingWeek(sandbox.lake.streams / "sliding_week"))


def stream_customer_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's visits: sessions in which consecutive events are at most an hour apart."""
    sandbox = Sandbox(spark, data_dir)
    return _run_replay(sandbox, CustomerVisits(sandbox.lake.streams / "visits"))


def stream_new_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first use of each new device by a contract that already had a known device."""
    sandbox = Sandbox(spark, data_dir)
    return _run_replay(sandbox, NewDeviceAlerts(sandbox.lake.streams / "new_devices"))


def stream_inactivity_alerts(
    spark: SparkSession, data_dir: str, period: Period = LOGGED_PERIOD
) -> DataFrame:
    """Return inactivity gaps that reached 14 or 31 days by the end of `period`, with any reactivation date."""
    sandbox = Sandbox(spark, data_dir)
    job = InactivityAlerts(
        sandbox.lake.streams / "inactivity", period.first, period.last
    )
    return _run_replay(sandbox, job, period.last)


def stream_win_backs(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return customers who are At Risk or Lost in gold as of `today` and appear in the live feed after that day."""
    sandbox = Sandbox(spark, data_dir)
    gold = segment_customers(sandbox.export.silver_events(), today)
    tomorrow = midnight(today + timedelta(days=1))
    return _run_replay(
        sandbox, WinBacks(sandbox.lake.streams / "win_backs", gold, since=tomorrow)
    )


def _run_replay(
    sandbox: Sandbox, job: StreamJob, today: date = FEED_TODAY
) -> DataFrame:
    if job.reads_silver:
        # Event IDs and app names account for most of silver's size, and no downstream streaming job reads them.
        replay(
            sandbox.export.silver_events().drop("event_id", "app_name"),
            "ingested_at",
            job.catch_up,
        )
    else:
        replay(sandbox.export.bronze_lines(), "landed_at", job.catch_up)
    return job.result(today)
