"""Data quality checks on silver: partition profiles, the impact of duplicates on gold, and volume anomalies."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    weekday,
    when,
)

from viewmill.functions.clock import DAY, SECOND, Period, utc_date
from viewmill.functions.conditions import has_device, is_in_period
from viewmill.operators import rfm
from viewmill.operators.dedup import VERSION_ORDER, one_per_event
from viewmill.operators.joins import join_null_safe

BASELINE_WEEKS = 4
ANOMALY_FACTOR = 2


def partition_profile(events: DataFrame) -> DataFrame:
    """Profile each date partition: rows, duplicates, nulls, invalid MACs, implausible values and top contract share."""
    checks = {
        "null_ids": col("event_id").isNull(),
        "null_regions": col("region").isNull(),
        "odd_macs": ~(has_device() & col("mac").rlike(r"\A[0-9A-F]{12}\z")),
        "overlong_rows": col("total_duration_sec") > DAY // SECOND,
        "future_rows": col("event_time") > col("ingested_at"),
    }
    per_contract = events.groupBy("date_partition", "contract").agg(
        count("*").alias("row_count"),
        *(count_if(condition).alias(name) for name, condition in checks.items()),
    )
    per_day = per_contract.groupBy("date_partition").agg(
        *(F.sum(name).alias(name) for name in ("row_count", *checks)),
        count("contract").alias("contracts"),
        (F.max("row_count") / F.sum("row_count")).alias("top_contract_share"),
    )
    duplicate_counts = events.groupBy("date_partition").agg(
        (count("event_id") - count_distinct("event_id")).alias("repeated_rows")
    )
    return join_null_safe(per_day, duplicate_counts, ["date_partition"]).select(
        "date_partition",
        "row_count",
        "null_ids",
        "repeated_rows",
        "null_regions",
        "odd_macs",
        "overlong_rows",
        "future_rows",
        "contracts",
        "top_contract_share",
    )


def repeat_inflation(events: DataFrame, today: date) -> DataFrame:
    """Return the customers whose gold row counts duplicate events, with metrics before and after deduplication."""
    join_keys = rfm.CUSTOMER_KEY
    reported = rfm.segment_customers(events, today)
    deduplicated = rfm.segment_customers(
        one_per_event(events.select("event_id", *VERSION_ORDER)), today
    ).select(
        *join_keys,
        col("frequency").alias("true_frequency"),
        col("total_duration_sec").alias("true_duration_sec"),
        col("rfm_segment").alias("true_segment"),
    )
    joined = join_null_safe(reported, deduplicated, join_keys, "left").fillna(
        {"true_frequency": 0, "true_duration_sec": 0}
    )
    return joined.filter(col("true_frequency") < col("frequency")).select(
        *join_keys,
        "frequency",
        "true_frequency",
        "total_duration_sec",
        "true_duration_sec",
        "rfm_segment",
        "true_segment",
    )


def volume_anomalies(events: DataFrame, period: Period) -> DataFrame:
    """Compare each region's daily event count with the median of the same weekday in the previous four weeks."""
    daily_counts = (
        events.filter(is_in_period(period))
        .groupBy("region", utc_date("event_time").alias("day"))
        .count()
    )
    # Each map is bounded: it has at most one entry per day of the period.
    per_region = daily_counts.groupBy("region").agg(
        map_from_entries(collect_list(struct("day", "count"))).alias("days")
    )
    zero_filled = per_region.withColumn("day", period.each_day()).select(
        "region", "day", coalesce(try_element_at("days", "day"), lit(0)).alias("events")
    )

    baseline_window = (
        Window.partitionBy("region", weekday("day"))
        .orderBy("day")
        .rowsBetween(-BASELINE_WEEKS, -1)
    )
    total, lowest, highest = (
        agg_func("events").over(baseline_window) for agg_func in (F.sum, F.min, F.max)
    )
    volume = col("events")
    baseline = col("baseline")
    flag = (
        when(baseline == 0, "no_baseline")
        .when(volume > baseline * ANOMALY_FACTOR, "spike")
        .when(volume < baseline / ANOMALY_FACTOR, "drop")
        .otherwise("normal")
    )
    return (
        zero_filled.withColumn(
            "baseline", (total - lowest - highest) / (BASELINE_WEEKS - 2)
        )
        .filter(col("day") >= period.first + timedelta(weeks=BASELINE_WEEKS))
        .withColumn("flag", flag)
    )
