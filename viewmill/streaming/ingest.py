"""Streams from raw lines to stored events, with three different answers to lateness."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, unix_micros

from viewmill.functions.clock import HOUR, as_utc, from_micros, slot_number
from viewmill.operators.cleaning import (
    get_extra_fields,
    parse_live_events,
    with_ingested_at,
)
from viewmill.operators.dedup import (
    VERSION_ORDER,
    earliest_first,
    one_per_event,
    with_unique_line_ids,
)
from viewmill.operators.joins import salted_lookup
from viewmill.operators.passes import cached
from viewmill.operators.running import with_preceding_aggregates
from viewmill.plans.silver import EVENT_COLUMNS, append_unseen
from viewmill.schemas import BIGINT, EVENT, SILVER, TIMESTAMP, record
from viewmill.sources.files import Folder
from viewmill.sources.progress import LATENESS_ALLOWANCE, Markers
from viewmill.sources.tables import DatePartitionedTable, VersionedTable
from viewmill.streaming.job import StreamJob


class SilverStream(StreamJob):
    """Appends each event to silver exactly once, as it first landed, however late that is.

    Silver itself is the memory of what was loaded, so the stream has no state to expire, and a
    replayed batch finds nothing left to add.
    """

    def __init__(self, folder: Folder, silver: DatePartitionedTable) -> None:
        super().__init__(folder)
        self.silver = silver

    def prepare(self, source: DataFrame) -> DataFrame:
        extra = get_extra_fields(self.silver.schema)
        return parse_live_events(source, extra).select(
            *EVENT_COLUMNS, *extra, "landed_at"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        _append_first_landed_events(self.silver, batch)

    def result(self, today: date) -> DataFrame:
        return self.silver.read().select(*EVENT_COLUMNS)


class LateLineRouter(StreamJob):
    """Sends each accepted line to `on_time`, or to `late` if it is behind the lateness allowance.

    A line is compared with the newest event among all lines that landed before it, in its own batch too,
    so the verdict doesn't depend on batching as it would with a watermark. Lines must come in landing order.
    `marker` is the newest event time from before the stream began.
    """

    def __init__(self, folder: Folder, marker: datetime | None = None) -> None:
        super().__init__(folder)
        self.first_marker = marker
        late_line = record(
            record(line_id=BIGINT), EVENT, landed_at=TIMESTAMP, marker=TIMESTAMP
        )
        self.on_time = VersionedTable(
            folder / "on_time", SILVER, partition_by=("date_partition",)
        )
        self.late = VersionedTable(folder / "late", late_line)
        self.markers = Markers(folder / "markers")

    def prepare(self, source: DataFrame) -> DataFrame:
        return parse_live_events(source).select("line_id", *EVENT_COLUMNS, "landed_at")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        carried = lit(
            self.markers.stored(self._marker_after(batch_id - 1))
            if batch_id
            else self.first_marker
        )
        with cached(batch) as lines:
            landings = lines.groupBy("landed_at").agg(
                F.max("event_time").alias("newest")
            )
            hour = slot_number("landed_at", HOUR)
            markers = with_preceding_aggregates(
                landings, [], "landed_at", hour, marker=(F.max, "newest")
            )
            markers = markers.select(
                "landed_at", greatest("marker", carried).alias("marker")
            )
            is_late = (
                col("event_time") <= col("marker") - LATENESS_ALLOWANCE
            ).eqNullSafe(True)
            with cached(
                salted_lookup(lines, markers, ["landed_at"], "line_id")
            ) as marked:
                self.late.publish(
                    with_unique_line_ids(marked.filter(is_late)), batch_id
                )
                self.deliver(
                    marked.filter(~is_late).drop("line_id", "marker"), batch_id
                )
            reached = lines.agg(
                unix_micros(greatest(F.max("event_time"), carried))
            ).first()[0]
        if reached is not None:
            self.markers.save(self._marker_after(batch_id), from_micros(reached))

    def deliver(self, on_time: DataFrame, batch_id: int) -> None:
        """Store a batch's lines that aren't late."""
        self.on_time.publish(with_ingested_at(on_time), batch_id)

    def result(self, today: date) -> DataFrame:
        late = self.late.read_versions()
        return late.select(
            "line_id", "event_id", "contract", "event_time", "landed_at", "marker"
        )

    @staticmethod
    def _marker_after(batch_id: int) -> str:
        """Batches take turns with two markers, so a replayed one still finds what its predecessor left."""
        return "after_odd_batch" if batch_id % 2 else "after_even_batch"


class WatermarkedSilverStream(LateLineRouter):
    """The incremental load as a stream: appends the on-time events that silver lacks, each as it first landed.

    The watermark starts at `since` and moves with every landing, so batching doesn't change the result.
    Lines at or behind it are kept in `late`.
    """

    def __init__(
        self, folder: Folder, silver: DatePartitionedTable, since: datetime
    ) -> None:
        super().__init__(folder, as_utc(since) + LATENESS_ALLOWANCE)
        self.silver = silver

    def prepare(self, source: DataFrame) -> DataFrame:
        extra = get_extra_fields(self.silver.schema)
        return parse_live_events(source, extra).select(
            "line_id", *EVENT_COLUMNS, *extra, "landed_at"
        )

    def deliver(self, on_time: DataFrame, batch_id: int) -> None:
        _append_first_landed_events(self.silver, on_time)

    def result(self, today: date) -> DataFrame:
        return self.silver.read().select(*EVENT_COLUMNS)


def _append_first_landed_events(silver: DatePartitionedTable, lines: DataFrame) -> None:
    with cached(
        one_per_event(lines, [earliest_first("landed_at"), *VERSION_ORDER])
    ) as events:
        append_unseen(silver, events)
