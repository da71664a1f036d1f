"""Data quality checks on a history export before it is merged into silver."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    struct,
    timestamp_micros,
    when,
)

from viewmill.functions.clock import Period, slot_number, to_micros
from viewmill.functions.conditions import is_valid
from viewmill.operators.cleaning import parse_documents
from viewmill.operators.dedup import VERSION_ORDER
from viewmill.sources.bronze import BATCH_INTERVAL


def compute_batch_coverage(documents: DataFrame, period: Period) -> DataFrame:
    """Count documents per expected batch slot. For an empty slot, `gap_slots` is the length of its gap."""
    slot_counts = (
        parse_documents(documents.filter(period.holds("batch_time")))
        .groupBy(slot_number("batch_time", BATCH_INTERVAL).alias("slot"))
        .agg(count("*").alias("docs"), count_if(is_valid()).alias("valid_docs"))
    )
    start_slot, end_slot = (
        to_micros(bound) // BATCH_INTERVAL for bound in (period.start, period.end)
    )
    expected_slots = documents.sparkSession.range(
        start_slot, end_slot, numPartitions=1
    ).toDF("slot")
    slots = expected_slots.join(slot_counts, "slot", "left").fillna(0)

    # The windows run over one row per slot, so their size is bounded by the period.
    is_empty = col("docs") == 0
    with_gap_ids = slots.withColumn(
        "hole", count_if(~is_empty).over(Window.orderBy("slot"))
    )
    gap_slots = when(
        is_empty, count_if(is_empty).over(Window.partitionBy("hole"))
    ).otherwise(0)
    slot_start = timestamp_micros(col("slot") * BATCH_INTERVAL)
    return with_gap_ids.select(
        slot_start.alias("slot_start"),
        "docs",
        "valid_docs",
        gap_slots.cast("int").alias("gap_slots"),
    )


def reconcile(documents: DataFrame, events: DataFrame, period: Period) -> DataFrame:
    """Return the event ids that don't match between an export of `period` and silver, with the differing columns.

    Both sides are unioned and aggregated once, which deduplicates each side and pairs the versions without a join.
    """

    def select_versions(df: DataFrame, side: str) -> DataFrame:
        version = struct(*VERSION_ORDER, "date_partition").alias(side)
        return df.filter(col("event_id").isNotNull()).select("event_id", version)

    def name_if_different(column_name: str) -> Column:
        return when(~exported[column_name].eqNullSafe(stored[column_name]), column_name)

    exported = col("exported")
    stored = col("stored")
    pairs = (
        select_versions(parse_documents(documents).filter(is_valid()), "exported")
        .unionByName(select_versions(events, "stored"), allowMissingColumns=True)
        .groupBy("event_id")
        .agg(F.max(exported).alias("exported"), F.max(stored).alias("stored"))
    )
    differing_columns = concat_ws(",", *map(name_if_different, VERSION_ORDER))
    status = (
        when(stored.isNull(), "only_backfill")
        .when(
            exported.isNull(),
            when(
                stored["date_partition"].between(period.first, period.last),
                "only_silver",
            ),
        )
        .when(differing_columns != "", "differs")
    )
    mismatches = pairs.withColumn("status", status).filter(col("status").isNotNull())
    return mismatches.select(
        "event_id",
        "status",
        when(col("status") == "differs", differing_columns).alias("differing_columns"),
    )
