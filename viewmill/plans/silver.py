"""Bronze to silver: the full load, the marker-based incremental load and a sweep for late-arriving events."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, unix_micros

from viewmill.functions.clock import Period, as_utc, from_micros
from viewmill.functions.conditions import is_valid
from viewmill.functions.parsing import is_blank
from viewmill.operators.cleaning import (
    PLAYER_FIELDS,
    get_extra_fields,
    with_ingested_at,
    parse_lines,
)
from viewmill.operators.dedup import VERSION_ORDER, one_per_event
from viewmill.operators.passes import ObservedMetrics, cached
from viewmill.schemas import BIGINT, EVENT, TIMESTAMP, record
from viewmill.sources.known_ids import known_ids
from viewmill.sources.lake import Lake
from viewmill.sources.progress import BRONZE_TO_SILVER, LATENESS_ALLOWANCE
from viewmill.sources.tables import DatePartitionedTable

WINDOW_DAYS = 7

EVENT_COLUMNS = (*EVENT.names, "date_partition")


@dataclass(frozen=True)
class SilverLoad:
    """Input and output row counts of a full load."""

    raw_lines: int
    clean_rows: int


@dataclass(frozen=True)
class SilverIncrement:
    """Row counts at each stage of an incremental load, and the resulting marker."""

    run_at: datetime
    cutoff: datetime
    raw_lines: int
    after_cutoff: int
    clean_rows: int
    appended_rows: int
    marker: datetime


@dataclass(frozen=True)
class SilverSweep:
    """Number of rows appended by a late-event sweep."""

    run_at: datetime
    appended_rows: int


_INCREMENT_REPORT_SCHEMA = record(
    run_at=TIMESTAMP,
    cutoff=TIMESTAMP,
    raw_lines=BIGINT,
    after_cutoff=BIGINT,
    clean_rows=BIGINT,
    appended_rows=BIGINT,
    marker=TIMESTAMP,
)


def clean_events(parsed_events: DataFrame, *extra_fields: str) -> DataFrame:
    """Filter to valid events and deduplicate by event ID. `extra_fields` are retained and break remaining ties."""
    valid_events = parsed_events.filter(is_valid()).select(
        *EVENT_COLUMNS, *extra_fields
    )
    return one_per_event(valid_events, [*VERSION_ORDER, *extra_fields])


def load_window(lake: Lake, today: date, days: int = WINDOW_DAYS) -> SilverLoad:
    """Overwrite silver with the cleaned events from the last `days` day folders."""
    extra_fields = get_extra_fields(lake.silver.schema)
    observed = ObservedMetrics(
        lake.bronze.read(Period.ending(today, days).first, today),
        raw_lines=~is_blank(col("raw_line")),
    )
    write_result = lake.silver.replace(
        with_ingested_at(
            clean_events(parse_lines(observed.rows, extra_fields), *extra_fields)
        )
    )
    report = SilverLoad(**observed.counts(), clean_rows=write_result.rows)
    lake.runs.record("silver_window", report)
    return report


def load_increment(lake: Lake, now: datetime) -> SilverIncrement:
    """Append events with an event time after the marker minus the lateness allowance, then advance the marker.

    Every run rereads the overlap, but only appends IDs that are not already in silver. The marker is capped
    at `now`, so a device whose clock runs ahead can't cause later runs to skip events from other devices.
    """
    now = as_utc(now)
    marker = lake.markers.load(BRONZE_TO_SILVER, now)
    cutoff = marker - LATENESS_ALLOWANCE
    is_after_cutoff = col("event_time") > cutoff
    extra_fields = get_extra_fields(lake.silver.schema)
    parsed_events = parse_lines(
        lake.bronze.read(cutoff.date(), now.date()), extra_fields
    )
    observed = ObservedMetrics(
        parsed_events,
        raw_lines=~is_blank(col("raw_line")),
        after_cutoff=is_after_cutoff,
    )

    with cached(
        clean_events(observed.rows.filter(is_after_cutoff), *extra_fields)
    ) as events:
        capped_micros = unix_micros(least("event_time", lit(now)))
        clean_rows, max_event_micros = events.agg(
            count("*"), F.max(capped_micros)
        ).first()
        appended_rows = append_unseen(lake.silver, events, now) if clean_rows else 0
    if clean_rows:
        marker = max(marker, from_micros(max_event_micros))
        lake.markers.save(BRONZE_TO_SILVER, marker)

    report = SilverIncrement(
        now,
        cutoff,
        **observed.counts(),
        clean_rows=clean_rows,
        appended_rows=appended_rows,
        marker=marker
    )
    lake.runs.record(BRONZE_TO_SILVER, report)
    return report


def sweep_late_events(
    lake: Lake, now: datetime, days: int = WINDOW_DAYS
) -> SilverSweep:
    """Append events from the last `days` day folders that are missing from silver, without updating the marker.

    The incremental load skips events that arrive late or have no event time. A nightly sweep loads them.
    """
    now = as_utc(now)
    lines = lake.bronze.read(Period.ending(now.date(), days).first, now.date())
    report = SilverSweep(now, append_lines(lake.silver, lines, now))
    lake.runs.record("silver_sweep", report)
    return report


def read_increment_log(lake: Lake) -> DataFrame:
    """Return one row per completed incremental load, with the fields of `SilverIncrement`."""
    return lake.runs.read(BRONZE_TO_SILVER, _INCREMENT_REPORT_SCHEMA)


def append_lines(
    silver: DatePartitionedTable, lines: DataFrame, ingested_at: datetime | None = None
) -> int:
    """Clean raw lines and append new events to silver regardless of event time. Return the appended row count."""
    extra_fields = get_extra_fields(silver.schema)
    with cached(
        clean_events(parse_lines(lines, extra_fields), *extra_fields)
    ) as events:
        return append_unseen(silver, events, ingested_at)


def append_unseen(
    silver: DatePartitionedTable, events: DataFrame, ingested_at: datetime | None = None
) -> int:
    """Append events whose ID is not already in silver and return the appended row count.

    `events` must be cleaned and cached. An event can be redelivered with a different timestamp,
    so IDs are checked across all partitions using the bucketed ID index.
    """
    with known_ids(events.sparkSession, silver) as id_index:
        return id_index.append_unseen(with_ingested_at(events, ingested_at)).rows


def add_player_fields(silver: DatePartitionedTable) -> None:
    """Add the player fields sent by newer devices to the silver schema. All subsequent loads populate them.

    Existing files are not rewritten, so the new columns read as null for historical rows.
    """
    silver.add_columns(
        **{name: field.data_type for name, field in PLAYER_FIELDS.items()}
    )
