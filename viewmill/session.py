"""Spark session configuration for the CLI.

These settings don't affect job results, so the library also works with any other session.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has min/max statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column takes longer than planning a five-minute batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every streaming query runs in a cloned session. With isolation, each clone would recompile all generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # One micro-batch generates more classes than the default cache of 100 entries can keep for the next.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.log.level": "WARN",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "viewmill",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. `settings` override the defaults and can include object-store options."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
