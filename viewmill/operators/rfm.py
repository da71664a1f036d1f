"""Aggregate events into gold: recency, frequency, watch time and segment per customer.

Gold is built in two steps. The measures don't depend on the as-of date, so they can be stored and merged;
`to_gold_snapshot` derives recency and the segment from them for any date.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    grouping,
    lit,
    pmod,
    shiftright,
    unix_date,
    when,
)

from viewmill import schemas
from viewmill.functions.segments import RFM, Segmentation, recency_days

# A contract with activity in two regions counts as two customers in gold.
CUSTOMER_KEY = tuple(schemas.CUSTOMER.names)


def events_to_activity(events: DataFrame) -> DataFrame:
    """Convert each event to a single-view activity summary, the input format of `activity_aggregates`."""
    event_time = col("event_time")
    return events.withColumns(
        {"last_seen": event_time, "first_seen": event_time, "frequency": lit(1)}
    )


def activity_aggregates() -> list[Column]:
    """Return the aggregate expressions that roll up activity summaries to a coarser grain."""
    return [
        F.max("last_seen").alias("last_seen"),
        F.min("first_seen").alias("first_seen"),
        F.sum("frequency").alias("frequency"),
        F.sum("total_duration_sec").alias("total_duration_sec"),
    ]


def summarise_events(
    events: DataFrame, keys: Sequence[str | Column] = CUSTOMER_KEY
) -> DataFrame:
    """Compute first and last event time, view count and watch time, grouped by `keys`."""
    return events_to_activity(events).groupBy(*keys).agg(*activity_aggregates())


def build_daily_summaries(events: DataFrame) -> DataFrame:
    """Aggregate events by customer, device and day, the coarsest grain from which gold can be derived exactly."""
    return summarise_events(events, [*CUSTOMER_KEY, "mac", "date_partition"])


def aggregate_measures(
    activity: DataFrame, keys: Sequence[str] = CUSTOMER_KEY
) -> DataFrame:
    """Compute totals and exact distinct device and day counts from summaries with `mac` and `date_partition`.

    Two distinct counts would make Spark triple the input before the shuffle. Instead, the input is
    pre-aggregated to one row per device and 64-day block, with active days in a bitmap, and only those rows
    are grouped both by device and by block. A customer with many devices stays distributed until the final count.
    """
    epoch_day = unix_date("date_partition")
    day_bit = call_function("shiftleft", lit(1).cast("long"), pmod(epoch_day, lit(64)))
    device_blocks = activity.groupBy(
        *keys, "mac", shiftright(epoch_day, 6).alias("day_block")
    ).agg(*activity_aggregates(), bit_or(day_bit).alias("day_bits"))
    subtotals = device_blocks.groupingSets(
        [[*keys, "mac"], [*keys, "day_block"]], *keys, "mac", "day_block"
    ).agg(
        *activity_aggregates(),
        bit_or("day_bits").alias("day_bits"),
        (grouping("mac") == 1).alias("by_days"),
    )
    additive_columns = ("frequency", "total_duration_sec", "day_bits")
    day_block_measures = {
        name: when(col("by_days"), col(name)) for name in additive_columns
    }
    return (
        subtotals.withColumns(day_block_measures)
        .groupBy(*keys)
        .agg(
            *activity_aggregates(),
            count("mac").alias("device_count"),
            coalesce(F.sum(bit_count("day_bits")), lit(0)).alias("active_days"),
        )
    )


def with_segment(
    customers: DataFrame, today: date, segmentation: Segmentation = RFM
) -> DataFrame:
    """Set `recency_days` and `rfm_segment` as of `today`, based on `last_seen` and `frequency`."""
    segment = segmentation.segment(col("frequency"), col("recency_days"))
    with_recency = customers.withColumn(
        "recency_days", recency_days("last_seen", today)
    )
    return with_recency.withColumn("rfm_segment", segment)


def to_gold_snapshot(
    customers: DataFrame,
    today: date,
    segmentation: Segmentation = RFM,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Derive gold as of `today` from measures or another gold snapshot, appending the columns in `keep`."""
    avg_duration = col("total_duration_sec") / col("frequency")
    with_averages = customers.withColumns(
        {
            "avg_duration_sec": avg_duration,
            "avg_duration_min": F.round(avg_duration / 60, 1),
        }
    )
    return with_segment(with_averages, today, segmentation).select(
        *schemas.GOLD.names, *keep
    )


def build_gold(
    events: DataFrame, today: date, segmentation: Segmentation = RFM
) -> DataFrame:
    """Build gold from silver rows without deduplicating them."""
    return to_gold_snapshot(
        aggregate_measures(events_to_activity(events)), today, segmentation
    )


def segment_customers(events: DataFrame, today: date) -> DataFrame:
    """Segment customers in a single shuffle, for reports that don't need gold's averages and distinct counts."""
    return with_segment(summarise_events(events), today)
