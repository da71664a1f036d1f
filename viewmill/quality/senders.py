"""Data quality issues traceable to one sender: contract spelling variants and device clock skew."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    struct,
    trim,
    unix_micros,
    upper,
    when,
)

from viewmill.functions.clock import DAY
from viewmill.functions.conditions import has_device
from viewmill.functions.segments import RFM, recency_days
from viewmill.operators import rfm

# No event really arrives this late, so a longer delay means that the device clock is behind.
MAX_DELAY = 30 * DAY


def spelling_splits(events: DataFrame, today: date) -> DataFrame:
    """Find contracts that gold treats as several customers because devices send them in lower case or padded.

    Contracts are grouped by their trimmed, upper-case form. `stray_rows` counts the rows that don't use the most
    frequent spelling. `main_segment` is the segment of that spelling alone, `merged_segment` of all spellings combined.
    """
    spellings = rfm.with_segment(
        rfm.summarise_events(events, ["contract"]), today
    ).withColumnRenamed("contract", "spelling")
    most_frequent = F.min(struct(-col("frequency"), "spelling", "rfm_segment"))
    total_frequency = F.sum("frequency")
    merged = spellings.groupBy(upper(trim("spelling")).alias("contract")).agg(
        count("*").alias("spellings"),
        most_frequent["spelling"].alias("main_spelling"),
        total_frequency.alias("row_count"),
        (total_frequency - F.max("frequency")).alias("stray_rows"),
        most_frequent["rfm_segment"].alias("main_segment"),
        RFM.segment(total_frequency, recency_days(F.max("last_seen"), today)).alias(
            "merged_segment"
        ),
    )
    return merged.filter(col("spellings") > 1)


def faulty_clocks(events: DataFrame) -> DataFrame:
    """Find devices with event times after ingestion or over `MAX_DELAY` before it, with their last affected load.

    A single future-dated event keeps a customer classified as recently active, so these devices mask churn.
    """
    delay = unix_micros("ingested_at") - unix_micros("event_time")
    is_ahead, is_behind = delay < 0, delay > MAX_DELAY
    device_stats = (
        events.filter(has_device() & col("event_time").isNotNull())
        .groupBy("mac")
        .agg(
            count("*").alias("timed_rows"),
            count_if(is_ahead).alias("ahead_rows"),
            count_if(is_behind).alias("behind_rows"),
            F.max(when(is_ahead | is_behind, col("ingested_at"))).alias(
                "last_fault_at"
            ),
            F.max("ingested_at").alias("last_load_at"),
        )
    )
    faulty = device_stats.filter(col("last_fault_at").isNotNull())
    return faulty.withColumn(
        "still_faulty", col("last_fault_at") == col("last_load_at")
    ).drop("last_load_at")
