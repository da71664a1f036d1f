"""Data quality queries that run on an export."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from viewmill.functions.clock import Period
from viewmill.quality import drift, feed, history, replay, senders, silver
from viewmill.sources.export import (
    BACKFILL_PERIOD,
    FEED_NOW,
    LOGGED_PERIOD,
    TODAY,
    Export,
    Sandbox,
)


def marker_backlog(
    spark: SparkSession, data_dir: str, now: datetime = FEED_NOW
) -> DataFrame:
    """Report each incremental job's lag, its pending rows, and the late rows that its marker skips."""
    sandbox = Sandbox(spark, data_dir).with_markers()
    export = sandbox.export
    return feed.compute_marker_backlog(
        export.bronze_lines(), export.silver_events(), sandbox.lake.markers, now
    )


def bronze_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every raw line and return the quarantined ones, with their rejection reason and source file."""
    sandbox = Sandbox(spark, data_dir)
    quarantine = feed.Quarantine(sandbox.lake.quarantine)
    quarantine.screen(sandbox.export.bronze_lines())
    return quarantine.faulty.read().drop("landed_at", "date_partition")


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the quarantined lines and return each line's outcome, with any event that it added to silver."""
    sandbox = Sandbox(spark, data_dir).with_silver()
    quarantine = feed.Quarantine(sandbox.lake.quarantine)
    quarantine.screen(sandbox.export.bronze_lines())
    return replay.replay_quarantine(quarantine, sandbox.lake.silver)


def bronze_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blank, malformed, invalid, duplicate and clean lines in each day folder."""
    return feed.stage_counts(Export(spark, data_dir).bronze_lines())


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field and JSON type in the raw logs, when it was seen, and whether the schema declares the field."""
    return drift.schema_drift(Export(spark, data_dir).bronze_lines())


def bronze_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of event arrival delays for each day folder."""
    return feed.lateness_profile(Export(spark, data_dir).bronze_lines())


def backfill_batch_coverage(
    spark: SparkSession, data_dir: str, period: Period = BACKFILL_PERIOD
) -> DataFrame:
    """Compare the history export with the expected three batches an hour and report the gaps."""
    return history.compute_batch_coverage(
        Export(spark, data_dir).backfill_docs(), period
    )


def backfill_silver_reconcile(
    spark: SparkSession, data_dir: str, period: Period = BACKFILL_PERIOD
) -> DataFrame:
    """Return the events that are only in the history export, only in silver, or differ between them."""
    export = Export(spark, data_dir)
    return history.reconcile(export.backfill_docs(), export.silver_events(), period)


def silver_partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics for each date partition of silver."""
    return silver.partition_profile(Export(spark, data_dir).silver_events())


def gold_repeat_inflation(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the customers whose gold metrics are inflated by duplicate events, with their deduplicated metrics."""
    return silver.repeat_inflation(Export(spark, data_dir).silver_events(), today)


def daily_volume_anomalies(
    spark: SparkSession, data_dir: str, period: Period = LOGGED_PERIOD
) -> DataFrame:
    """Return each region's daily volume, flagging drops and spikes against that weekday's baseline."""
    return silver.volume_anomalies(Export(spark, data_dir).silver_events(), period)


def contract_spelling_splits(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Find contracts split into several customers by case or padding, with the segment they would have if merged."""
    return senders.spelling_splits(Export(spark, data_dir).silver_events(), today)


def faulty_clock_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices whose clock has run ahead or far behind, and report whether it still did in their latest load."""
    return senders.faulty_clocks(Export(spark, data_dir).silver_events())
