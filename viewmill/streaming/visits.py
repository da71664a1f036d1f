"""Sessionize each contract's live events into visits separated by more than an hour of inactivity.

Spark's session windows require a watermark and drop late data. Here an event can extend or merge stored
visits no matter how late it arrives. A visit is built from *parts*: stored visits, and hourly buckets of a
batch's events (events in one bucket always belong to the same visit). The number of parts per contract is
therefore bounded by the time span rather than by event volume.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count_if,
    lit,
    struct,
    unix_micros,
    when,
)

from viewmill.functions.clock import HOUR, slot_start, utc_date
from viewmill.operators.cleaning import parse_live_events
from viewmill.operators.joins import approx_semi_join, lookup, unseen
from viewmill.operators.passes import cached
from viewmill.schemas import BIGINT, TEXT, TIMESTAMP, record
from viewmill.sources.files import Folder
from viewmill.sources.tables import collect_distinct_days
from viewmill.sources.upserts import UpsertTable
from viewmill.streaming.job import StreamJob
from viewmill.streaming.log import LineLog

VISIT_GAP = HOUR

# A visit's ID is its start time when first created. The ID doesn't change if earlier events arrive later.
_VISIT_KEY_SCHEMA = record(contract=TEXT, visit_id=TIMESTAMP)
_VISIT_SCHEMA = record(
    _VISIT_KEY_SCHEMA,
    first_event=TIMESTAMP,
    last_event=TIMESTAMP,
    events=BIGINT,
    devices=BIGINT,
)
_LINE_SCHEMA = record(event_id=TEXT, mac=TEXT, event_time=TIMESTAMP)
_PART_KEY_COLUMNS = ("contract", "stored", "part_id")


class CustomerVisits(StreamJob):
    """Maintains each visit's start and end times and its distinct event and device counts.

    Lines are logged by visit, and a batch counts only the event IDs and devices that are new to the visit.
    When visits merge, lines from the smaller ones are reassigned to the largest and treated as new. This
    avoids recounting a long-running visit, such as a venue's, which may never end.
    """

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder)
        self.log = LineLog(folder / "lines", record(_VISIT_KEY_SCHEMA, _LINE_SCHEMA))
        self.visits = UpsertTable(
            folder / "visits", _VISIT_SCHEMA, _VISIT_KEY_SCHEMA.names
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        part_columns = {
            "stored": lit(False),
            "part_id": slot_start("event_time", VISIT_GAP),
        }
        return (
            parse_live_events(source)
            .withColumns(part_columns)
            .select(*_PART_KEY_COLUMNS, *_LINE_SCHEMA.names)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with (
            cached(batch.distinct()) as lines,
            cached(
                _get_changed_visit_parts(
                    self.visits.read(batch_id, lines.select("contract")), lines
                )
            ) as parts,
        ):
            stored_parts = parts.filter("stored").withColumn(
                "date_partition", utc_date("part_id")
            )
            prev_lines = self.log.before(batch_id, collect_distinct_days(stored_parts))
            obsolete_keys = stored_parts.filter("joins").select(
                "contract", col("part_id").alias("visit_id")
            )
            candidates = lines.union(
                _to_stored_parts(approx_semi_join(prev_lines, obsolete_keys)).select(
                    lines.columns
                )
            )
            part_to_visit = parts.filter("joins").select(*_PART_KEY_COLUMNS, "visit_id")

            with cached(
                lookup(
                    candidates,
                    part_to_visit,
                    _PART_KEY_COLUMNS,
                    spread_by=struct(_LINE_SCHEMA.names),
                )
            ) as added_lines:
                self.visits.upsert(
                    batch_id,
                    _merge_visit_parts(parts, added_lines, prev_lines),
                    deleted=obsolete_keys,
                )
                self.log.add(
                    batch_id,
                    added_lines.withColumn("date_partition", utc_date("visit_id")),
                )

    def result(self, today: date) -> DataFrame:
        return self.visits.read().drop("visit_id")


def _to_stored_parts(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("visit_id", "part_id").withColumn("stored", lit(True))


def _get_changed_visit_parts(visits: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the parts of each visit that has new lines, with their target `visit_id`.

    The largest stored part keeps its ID. The `joins` column flags all other parts for merging into the visit.
    """
    bounds = F.min("event_time").alias("first_event"), F.max("event_time").alias(
        "last_event"
    )
    parts = _to_stored_parts(visits).unionByName(
        lines.groupBy(*_PART_KEY_COLUMNS).agg(*bounds), allowMissingColumns=True
    )

    contract_window = Window.partitionBy("contract").orderBy("first_event", "stored")
    prev_max_end = F.max("last_event").over(
        contract_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_visit_start = prev_max_end.isNull() | (
        unix_micros("first_event") - unix_micros(prev_max_end) > VISIT_GAP
    )
    visit_window = Window.partitionBy("contract", "visit_start")
    largest_stored_part = F.max(when(col("stored"), struct("events", "part_id"))).over(
        visit_window
    )
    return (
        parts.withColumn("opens", is_visit_start)
        .withColumn(
            "visit_start",
            F.max(when(col("opens"), col("first_event"))).over(contract_window),
        )
        .withColumns(
            {
                "largest": largest_stored_part,
                "unchanged": bool_and("stored").over(visit_window),
            }
        )
        .filter(~col("unchanged"))
        .select(
            *parts.columns, coalesce("largest.part_id", "visit_start").alias("visit_id")
        )
        .withColumn("joins", ~col("stored") | (col("part_id") != col("visit_id")))
    )


def _merge_visit_parts(
    parts: DataFrame, added_lines: DataFrame, prev_lines: DataFrame
) -> DataFrame:
    """Merge each visit's time bounds and increment its counts by the new event IDs and devices in `added_lines`."""

    def unpivot_ids(lines: DataFrame) -> DataFrame:
        return lines.unpivot(
            _VISIT_KEY_SCHEMA.names, ["event_id", "mac"], "kind", "value"
        ).filter(col("value").isNotNull())

    def increment_count(count_col: str, kind: str) -> Column:
        stored_count = F.sum(when(~col("joins"), col(count_col)).otherwise(0))
        return (stored_count + count_if(col("kind") == kind)).alias(count_col)

    return (
        parts.unionByName(
            unseen(unpivot_ids(added_lines), unpivot_ids(prev_lines)),
            allowMissingColumns=True,
        )
        .groupBy(_VISIT_KEY_SCHEMA.names)
        .agg(
            F.min("first_event").alias("first_event"),
            F.max("last_event").alias("last_event"),
            increment_count("events", "event_id"),
            increment_count("devices", "mac"),
        )
    )
