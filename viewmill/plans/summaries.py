"""Daily customer summaries, used to build gold over windows longer than silver's retention period."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, when

from viewmill.functions.clock import Period
from viewmill.operators import rfm
from viewmill.schemas import GOLD
from viewmill.sources.tables import DatePartitionedTable


def store_summaries(summaries: DatePartitionedTable, events: DataFrame) -> None:
    """Overwrite only the summary partitions for the dates in `events`, which must contain complete days."""
    summaries.replace_days(
        rfm.build_daily_summaries(events.filter(col("date_partition").isNotNull()))
    )


def build_gold_by_window(
    summaries: DatePartitionedTable, today: date, windows: Sequence[int] = (7, 30, 90)
) -> DataFrame:
    """Build gold for each window ending `today`, labeled by `window_days`, in a single scan of the summaries."""
    window_starts = {days: Period.ending(today, days).first for days in windows}
    window_labels = [
        when(col("date_partition") >= start, days)
        for days, start in window_starts.items()
    ]
    exploded = summaries.read_since(min(window_starts.values())).withColumn(
        "window_days", explode(array(*window_labels))
    )
    measures = rfm.aggregate_measures(
        exploded.filter(col("window_days").isNotNull()),
        ["window_days", *rfm.CUSTOMER_KEY],
    )
    return rfm.to_gold_snapshot(measures, today, keep=["window_days"]).select(
        "window_days", *GOLD.names
    )
