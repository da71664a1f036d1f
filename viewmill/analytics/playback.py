"""Playback interval analytics: sessionization, hourly load and device concurrency."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lead,
    lit,
    max_by,
    pmod,
    sequence,
    stack,
    timestamp_micros,
    when,
)

from viewmill.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    Period,
    floor_div,
    to_micros,
    utc_date,
)
from viewmill.functions.conditions import has_device
from viewmill.operators import intervals
from viewmill.operators.dedup import drop_reloaded_duplicates

SESSION_GAP = 30 * MINUTE

_DEVICE_KEYS = ("contract", "mac")

# Summing microseconds over very large inputs overflows a 64-bit integer.
_WIDE_DECIMAL_TYPE = "decimal(28, 0)"


def viewing_sessions(events: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Sessionize viewings per device, starting a new session after more than `gap` microseconds of inactivity.

    Viewings that start in the same time slot of length `gap` always share a session, so they are pre-aggregated.
    The per-device window then has one row per slot and app, regardless of the device's event count.
    """
    slots = (
        intervals.to_playback_intervals(drop_reloaded_duplicates(events))
        .groupBy(*_DEVICE_KEYS, "app_name", floor_div(col("start"), gap))
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            count("*").alias("viewings"),
            F.sum("total_duration_sec").alias("watch_sec"),
        )
    )
    device_window = Window.partitionBy(*_DEVICE_KEYS).orderBy("start", "app_name")
    prev_max_end = F.max("end").over(
        device_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_window = device_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        slots.withColumn("opens", col("start") - prev_max_end > gap)
        .withColumn("session", count_if("opens").over(cumulative_window))
        .groupBy(*_DEVICE_KEYS, "session")
        .agg(
            timestamp_micros(F.min("start")).alias("session_start"),
            timestamp_micros(F.max("end")).alias("session_end"),
            F.sum("viewings").alias("viewings"),
            F.sum("watch_sec").alias("watch_sec"),
            count_distinct("app_name").alias("app_count"),
        )
        .drop("session")
    )


def hourly_watch_load(events: DataFrame, period: Period) -> DataFrame:
    """Compute active viewings and seconds watched per region and clock hour.

    Each viewing emits boundary rows for its first and last hour, recording the unwatched part of each.
    The hours in between are filled from a running count, so even a weeks-long viewing needs only two rows.
    """
    start = col("start")
    end = col("end")
    one = lit(1)
    zero = lit(0)
    start_boundary = floor_div(start, HOUR), one, zero, pmod(start, lit(HOUR))
    end_boundary = floor_div(end - 1, HOUR), zero, one, pmod(-end, lit(HOUR))
    boundaries = (
        intervals.clip_to_period(
            intervals.to_playback_intervals(drop_reloaded_duplicates(events)), period
        )
        .select(
            "region",
            stack(lit(2), *start_boundary, *end_boundary).alias(
                "hour", "starts", "ends", "missed"
            ),
        )
        .groupBy("region", "hour")
        .agg(
            F.sum("starts").alias("starts"),
            F.sum("ends").alias("ends"),
            F.sum(col("missed").cast(_WIDE_DECIMAL_TYPE)).alias("missed"),
        )
    )
    region_window = Window.partitionBy("region").orderBy("hour")
    running_counts = boundaries.withColumns(
        {
            "going_on": F.sum(col("starts") - col("ends")).over(region_window),
            "next_mark": lead("hour").over(region_window),
        }
    )
    last_covered_hour = when(col("going_on") > 0, col("next_mark") - 1).otherwise(
        col("hour")
    )
    hours = running_counts.withColumn(
        "covered", explode(sequence("hour", last_covered_hour))
    )

    def get_boundary_value(column: str) -> Column:
        return when(col("covered") == col("hour"), col(column)).otherwise(0)

    viewings = col("going_on") + get_boundary_value("ends")
    watch_micros = viewings.cast(_WIDE_DECIMAL_TYPE) * HOUR - get_boundary_value(
        "missed"
    )
    return hours.select(
        "region",
        timestamp_micros(col("covered") * HOUR).alias("hour_start"),
        viewings.alias("viewings"),
        (watch_micros.cast("double") / SECOND).alias("watch_sec"),
    )


def peak_concurrent_devices(events: DataFrame, period: Period) -> DataFrame:
    """Compute the peak number of concurrent devices per region and day, and when it was first reached."""
    viewings = intervals.clip_to_period(intervals.to_playback_intervals(events), period)
    # Sample concurrency at each midnight to count playback carried over from the previous day.
    midnights = range(to_micros(period.start), to_micros(period.end), DAY)
    concurrency = intervals.concurrency(viewings, "region", _DEVICE_KEYS, midnights)
    peak_candidates = concurrency.filter((col("change") >= 0) & (col("level") > 0))
    day = utc_date(timestamp_micros("instant")).alias("day")
    # Rank by highest concurrency, then earliest time. A numeric key avoids the sort-based aggregation a struct needs.
    rank_key = col("level").cast("decimal(19, 0)") * DAY - col("instant")
    return peak_candidates.groupBy("region", day).agg(
        F.max("level").alias("peak_devices"),
        timestamp_micros(max_by("instant", rank_key)).alias("peak_at"),
    )


def simultaneous_device_use(events: DataFrame) -> DataFrame:
    """Find contracts with concurrent playback, with their peak device count, total overlap and first overlap time."""
    level = col("level")
    prev_level = col("level") - col("change")
    # Total overlap is the sum of overlap end times minus the sum of overlap start times.
    signed_instant = when(prev_level <= 1, -col("instant")).when(
        level <= 1, col("instant")
    )
    return (
        intervals.concurrency(
            intervals.to_playback_intervals(events.filter(has_device())),
            "contract",
            ["mac"],
        )
        .filter(greatest(prev_level, level) > 1)
        .groupBy("contract")
        .agg(
            F.max(level).alias("peak_devices"),
            (
                F.sum(signed_instant.cast(_WIDE_DECIMAL_TYPE)).cast("double") / SECOND
            ).alias("overlap_sec"),
            timestamp_micros(F.min("instant")).alias("first_overlap"),
        )
    )
