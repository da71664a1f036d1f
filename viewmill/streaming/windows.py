"""Event-time window aggregations without a watermark, so arbitrarily late events still update their windows."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, date_sub, lit, window

from viewmill.functions.clock import MINUTE, slot_start, utc_date
from viewmill.operators.cleaning import parse_live_events
from viewmill.operators.joins import unseen
from viewmill.operators.passes import cached
from viewmill.schemas import BIGINT, DATE, DOUBLE, EVENT, TEXT, TIMESTAMP, record
from viewmill.sources.files import Folder
from viewmill.sources.upserts import UpsertTable
from viewmill.streaming.job import StreamJob
from viewmill.streaming.log import LineLog

TRAFFIC_WINDOW = 5 * MINUTE

_WINDOW_KEY_SCHEMA = record(window_start=TIMESTAMP, region=TEXT)
_TRAFFIC_METRICS_SCHEMA = record(
    events=BIGINT, customers=BIGINT, total_duration_sec=BIGINT
)
_SLIDING_WEEK_SCHEMA = record(
    last_day=DATE,
    region=TEXT,
    events=BIGINT,
    total_duration_sec=BIGINT,
    avg_duration_sec=DOUBLE,
)


class RegionWindows(StreamJob):
    """Aggregates event count, distinct customers and watch time per region in five-minute tumbling windows.

    Duplicate lines count once. Each batch scans the log partitions for its dates and adds only the lines
    and contracts that are new to a window, so windows are never recomputed from scratch.
    """

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder)
        self.log = LineLog(folder / "lines", record(EVENT, window_start=TIMESTAMP))
        self.windows = UpsertTable(
            folder / "windows",
            record(_WINDOW_KEY_SCHEMA, _TRAFFIC_METRICS_SCHEMA),
            _WINDOW_KEY_SCHEMA.names,
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        window_start = slot_start("event_time", TRAFFIC_WINDOW).alias("window_start")
        return parse_live_events(source).select(
            *EVENT.names, window_start, "date_partition"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            prev_lines = self.log.before(batch_id, self.log.add(batch_id, batch))
            new_lines = unseen(batch, prev_lines).withColumns(
                {"events": lit(1), "touched": lit(True)}
            )
            new_customers = unseen(
                batch.select(*_WINDOW_KEY_SCHEMA.names, "contract"), prev_lines
            )
            windows = (
                self.windows.read(batch_id, batch.select(_WINDOW_KEY_SCHEMA.names))
                .unionByName(new_lines, allowMissingColumns=True)
                .unionByName(
                    new_customers.withColumn("customers", lit(1)),
                    allowMissingColumns=True,
                )
                .groupBy(_WINDOW_KEY_SCHEMA.names)
                .agg(
                    *(
                        F.sum(name).alias(name)
                        for name in _TRAFFIC_METRICS_SCHEMA.names
                    ),
                    bool_or("touched").alias("touched")
                )
            )
            self.windows.upsert(batch_id, windows.filter("touched"))

    def result(self, today: date) -> DataFrame:
        return self.windows.read()


class SlidingWeek(StreamJob):
    """Aggregates silver rows into event count and watch time per region over seven UTC days, sliding daily.

    The metrics are additive and there are few windows, so Spark's built-in window aggregation manages the state.
    """

    reads_silver = True
    output_mode = "update"

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder)
        self.windows = UpsertTable(
            folder / "windows", _SLIDING_WEEK_SCHEMA, ["last_day", "region"]
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return (
            source.filter(col("event_time") <= col("ingested_at"))
            .groupBy(window("event_time", "7 days", "1 day"), "region")
            .agg(
                count("*").alias("events"),
                F.sum("total_duration_sec").alias("total_duration_sec"),
            )
            .withColumn("last_day", date_sub(utc_date("window.end"), 1))
            .withColumn("avg_duration_sec", col("total_duration_sec") / col("events"))
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self.windows.changes.has(batch_id):
            # The batch is already published, but Spark commits the aggregation state only if it is evaluated.
            batch.write.format("noop").mode("append").save()
        self.windows.upsert(batch_id, batch)

    def result(self, today: date) -> DataFrame:
        return self.windows.read()
