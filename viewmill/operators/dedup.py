"""Deterministic event deduplication, based on column values and independent of row order.

It uses an aggregate rather than a window: partial aggregation reduces each id to one row per task before the
shuffle, even for a hot key that makes up a third of the input, such as the null id.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct, unix_micros, when, xxhash64

# Deduplication keeps the version of an event that sorts highest by these columns; nulls sort lowest.
VERSION_ORDER = (
    "event_time",
    "total_duration_sec",
    "contract",
    "mac",
    "app_name",
    "region",
)


def one_per_event(
    events: DataFrame, order: Sequence[str | Column] = VERSION_ORDER
) -> DataFrame:
    """Deduplicate by `event_id`, keeping the row that sorts highest by `order`. Null ids are treated as one id."""
    key_cols = {
        "event_id",
        *(sort_key for sort_key in order if isinstance(sort_key, str)),
    }
    row_struct = struct(
        *order, *(name for name in events.columns if name not in key_cols)
    )
    deduplicated = events.groupBy("event_id").agg(F.max(row_struct).alias("winner"))
    return deduplicated.select("event_id", "winner.*").select(events.columns)


def earliest_first(timestamp_col: str) -> Column:
    """Return a sort key for `order` that makes deduplication keep the earliest timestamp."""
    return (-unix_micros(timestamp_col)).alias(f"earliest_{timestamp_col}")


def drop_reloaded_duplicates(events: DataFrame) -> DataFrame:
    """Drop `ingested_at` and deduplicate rows that are otherwise identical."""
    return events.drop("ingested_at").distinct()


def with_unique_line_ids(lines: DataFrame) -> DataFrame:
    """Make `line_id` unique by assigning a new id to each occurrence after the first.

    Only identical lines in the same file share an id, so file size bounds each window partition and the order
    within it doesn't matter.
    """
    occurrence = row_number().over(Window.partitionBy("line_id").orderBy("line_id"))
    unique_id = when(col("_copy") == 1, col("line_id")).otherwise(
        xxhash64("line_id", "_copy")
    )
    return (
        lines.withColumn("_copy", occurrence)
        .withColumn("line_id", unique_id)
        .drop("_copy")
    )
