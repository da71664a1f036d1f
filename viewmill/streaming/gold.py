"""Incremental updates to gold and the dashboard totals from a stream of silver rows.

Stored state is independent of the current date. Recency and segments are computed at read time, so they stay
correct after midnight, even for customers with no new events.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    coalesce,
    col,
    collect_set,
    datediff,
    first,
    least,
    lit,
    size,
    struct,
)
from pyspark.sql.types import ArrayType

from viewmill.functions.clock import utc_date
from viewmill.functions.segments import RFM
from viewmill.operators import rfm
from viewmill.operators.joins import unseen
from viewmill.operators.passes import cached
from viewmill.operators.rfm import CUSTOMER_KEY
from viewmill.schemas import BIGINT, CUSTOMER, DATE, MEASURES, TEXT, TIMESTAMP, record
from viewmill.sources.files import Folder
from viewmill.sources.lake import Lake
from viewmill.sources.upserts import UpsertTable
from viewmill.streaming.job import StreamJob

_DEVICE_SCHEMA = record(CUSTOMER, mac=TEXT)

# Each customer row keeps its previous measures in `replaced`, so totals can be updated from the change log alone.
_PREVIOUS_MEASURES_SCHEMA = record(
    last_seen=TIMESTAMP, frequency=BIGINT, total_duration_sec=BIGINT
)
_CUSTOMER_STATE_SCHEMA = record(
    MEASURES, days=ArrayType(DATE), replaced=_PREVIOUS_MEASURES_SCHEMA
)

# Customers who share this grouping key are in the same segment on any date.
_CELL_KEY_SCHEMA = record(region=TEXT, last_day=DATE, capped_frequency=BIGINT)
_TOTALS_SCHEMA = record(customers=BIGINT, events=BIGINT, total_duration_sec=BIGINT)


class GoldStream(StreamJob):
    """Merges each batch into the stored measures of its customers without rereading earlier events.

    Active days grow by at most one entry per date, so they are stored as an array in the customer's row.
    The number of devices is unbounded, so they are stored in a separate table.
    """

    reads_silver = True

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder)
        self.boxes = UpsertTable(folder / "boxes", _DEVICE_SCHEMA)
        self.customers = UpsertTable(
            folder / "customers", _CUSTOMER_STATE_SCHEMA, CUSTOMER_KEY
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(rfm.build_daily_summaries(batch)) as summaries_df:
            devices_df = summaries_df.filter(col("mac").isNotNull()).select(
                _DEVICE_SCHEMA.names
            )
            self.boxes.upsert(batch_id, unseen(devices_df, self.boxes.read(batch_id)))
            new_devices_df = self.boxes.changes.read(batch_id).select(
                *CUSTOMER_KEY, lit(1).alias("device_count")
            )
            state_df = self.customers.read(batch_id, summaries_df.select(*CUSTOMER_KEY))
            self.customers.upsert(
                batch_id, _merge_customer_state(state_df, summaries_df, new_devices_df)
            )

    def result(self, today: date) -> DataFrame:
        return rfm.to_gold_snapshot(self.customers.read(), today)


def publish_streamed_gold(lake: Lake, today: date) -> int:
    """Merge new silver files into the stream's state, publish it as full-history gold, and return the version.

    The result matches a full rebuild, but the cost scales with new rows and customer count rather than all history.
    """
    job = GoldStream(lake.follower("gold"))
    job.follow(lake).awaitTermination()
    return lake.gold.publish(job.result(today), notes={"today": today.isoformat()})


def _merge_customer_state(
    state_df: DataFrame, summaries_df: DataFrame, new_devices_df: DataFrame
) -> DataFrame:
    """Return the updated state for each customer in the batch's `summaries_df`."""
    previous_days = coalesce(first("days", ignorenulls=True), array())
    return (
        state_df.withColumn("replaced", struct(*_PREVIOUS_MEASURES_SCHEMA.names))
        .unionByName(
            summaries_df.withColumn("touched", lit(True)), allowMissingColumns=True
        )
        .unionByName(new_devices_df, allowMissingColumns=True)
        .groupBy(*CUSTOMER_KEY)
        .agg(
            *rfm.activity_aggregates(),
            coalesce(F.sum("device_count"), lit(0)).alias("device_count"),
            array_union(previous_days, collect_set("date_partition")).alias("days"),
            first("replaced", ignorenulls=True).alias("replaced"),
            bool_or("touched").alias("touched"),
        )
        .filter("touched")
        .withColumn("active_days", size("days").cast("long"))
    )


class DashboardStream(GoldStream):
    """Also maintains dashboard totals by subtracting each updated customer's old measures and adding the new ones."""

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder)
        self.cells = UpsertTable(
            folder / "totals",
            record(_CELL_KEY_SCHEMA, _TOTALS_SCHEMA),
            _CELL_KEY_SCHEMA.names,
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        super().apply(batch, batch_id)
        changes_df = self.customers.changes.read(batch_id)
        retractions_df = _dashboard_deltas(
            changes_df.filter(col("replaced").isNotNull()).select(
                "region", "replaced.*"
            ),
            sign=-1,
        )
        additions_df = _dashboard_deltas(changes_df, sign=1)
        deltas_df = retractions_df.unionByName(additions_df).withColumn(
            "moved", lit(True)
        )
        totals_df = (
            deltas_df.unionByName(self.cells.read(batch_id), allowMissingColumns=True)
            .groupBy(_CELL_KEY_SCHEMA.names)
            .agg(
                *(F.sum(name).alias(name) for name in _TOTALS_SCHEMA.names),
                bool_or("moved").alias("moved"),
            )
        )
        self.cells.upsert(batch_id, totals_df.filter("moved"))

    def result(self, today: date) -> DataFrame:
        """Return customer counts, event counts and watch time per region and segment, without reading gold."""
        segment = RFM.segment(col("capped_frequency"), datediff(lit(today), "last_day"))
        return (
            self.cells.read()
            .filter(col("customers") > 0)
            .groupBy("region", segment.alias("rfm_segment"))
            .agg(*(F.sum(name).alias(name) for name in _TOTALS_SCHEMA.names))
        )


def _dashboard_deltas(customers_df: DataFrame, sign: int) -> DataFrame:
    return customers_df.select(
        "region",
        utc_date("last_seen").alias("last_day"),
        least("frequency", lit(RFM.frequency_ceiling)).alias("capped_frequency"),
        lit(sign).alias("customers"),
        (sign * col("frequency")).alias("events"),
        (sign * col("total_duration_sec")).alias("total_duration_sec"),
    )
