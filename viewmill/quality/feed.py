"""Data quality checks for the raw feed. Each input row holds a raw line, its source and its arrival time."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    to_date,
    unix_micros,
    when,
)

from viewmill.functions.clock import DAY, HOUR, as_utc
from viewmill.functions.conditions import has_contract, has_duration, is_valid
from viewmill.functions.parsing import is_blank
from viewmill.operators.cleaning import parse_lines
from viewmill.operators.dedup import with_unique_line_ids
from viewmill.operators.passes import cached
from viewmill.schemas import BIGINT, DATE, EVENT, TEXT, TIMESTAMP, record
from viewmill.sources.files import Folder
from viewmill.sources.progress import (
    BRONZE_TO_SILVER,
    LATENESS_ALLOWANCE,
    SILVER_TO_GOLD,
    Markers,
)
from viewmill.sources.tables import (
    DatePartitionedTable,
    VersionedTable,
    collect_distinct_days,
)

_ORIGIN_SCHEMA = record(line_id=BIGINT, day_folder=TEXT, file_name=TEXT)


def rejection_reason() -> Column:
    """Return the first validation failure for a parsed line, or null if it passes every check."""
    return (
        when(is_blank(col("raw_line")), "blank")
        .when(~col("well_formed"), "malformed")
        .when(~has_contract(), "no_contract")
        .when(~has_duration(), "bad_duration")
        .when(col("event_time").isNull(), "bad_time")
        .when(col("event_time") > col("landed_at"), "future_time")
        .when(col("event_id").isNull(), "no_id")
    )


class Quarantine:
    """Stores rejected lines verbatim for repair and replay, separately from accepted events.

    Both tables are partitioned by upload date, so reprocessing a day overwrites its previous results.
    `replays` has one version per replay, recording the outcome of every line.
    """

    def __init__(self, folder: Folder) -> None:
        faulty_schema = record(
            _ORIGIN_SCHEMA,
            reason=TEXT,
            raw_line=TEXT,
            landed_at=TIMESTAMP,
            date_partition=DATE,
        )
        self.faulty = DatePartitionedTable(folder / "faulty", faulty_schema)
        self.accepted = DatePartitionedTable(
            folder / "accepted", record(_ORIGIN_SCHEMA, EVENT, date_partition=DATE)
        )
        replay_schema = record(
            record(line_id=BIGINT, reason=TEXT, outcome=TEXT),
            EVENT,
            date_partition=DATE,
        )
        self.replays = VersionedTable(folder / "replays", replay_schema)

    def screen(self, lines: DataFrame) -> None:
        """Validate each line and route it to `faulty` or `accepted`. `lines` must contain complete day folders."""
        reason = col("reason")
        with_reasons = parse_lines(lines).withColumn("reason", rejection_reason())
        derived_columns = {
            "raw_line": when(reason.isNotNull(), col("raw_line")),
            "date_partition": to_date("day_folder", "yyyyMMdd"),
        }
        with cached(with_reasons.withColumns(derived_columns)) as validated:
            days = collect_distinct_days(validated)
            rejected = with_unique_line_ids(validated.filter(reason.isNotNull()))
            self.faulty.replace_days(rejected, days & set(self.faulty.days()))
            self.accepted.replace_days(
                validated.filter(reason.isNull()), days & set(self.accepted.days())
            )


def stage_counts(lines: DataFrame) -> DataFrame:
    """Count blank, malformed, invalid, duplicate and clean lines per day folder."""
    stage = (
        when(is_blank(col("raw_line")), "blank")
        .when(~col("well_formed"), "malformed")
        .when(~is_valid(), "invalid")
        .otherwise("valid")
    )

    def count_lines(stage_name: str) -> Column:
        return count_if(col("stage") == stage_name)

    # Wrap the ID in a struct so that null counts as one distinct value.
    clean_rows = count_distinct(when(col("stage") == "valid", struct("event_id")))
    line_counts = (
        parse_lines(lines)
        .withColumn("stage", stage)
        .groupBy("day_folder")
        .agg(
            count_lines("blank").alias("blank_lines"),
            (count("*") - count_lines("blank")).alias("raw_lines"),
            count_lines("malformed").alias("malformed_lines"),
            count_lines("invalid").alias("invalid_lines"),
            (count_lines("valid") - clean_rows).alias("duplicate_lines"),
            clean_rows.alias("clean_rows"),
        )
    )
    file_counts = lines.groupBy("day_folder").agg(
        count_distinct("file_name").alias("files")
    )
    return file_counts.join(line_counts, "day_folder")


def lateness_profile(lines: DataFrame) -> DataFrame:
    """Return valid line counts and watch time per day folder, grouped into bands by arrival delay."""
    delay_micros = unix_micros("landed_at") - unix_micros("event_time")
    band = (
        when(delay_micros.isNull(), "unknown")
        .when(delay_micros < 0, "future")
        .when(delay_micros < LATENESS_ALLOWANCE // timedelta(microseconds=1), "on_time")
        .when(delay_micros < HOUR, "within_hour")
        .when(delay_micros < DAY, "within_day")
        .otherwise("older")
    )
    band_totals = (
        parse_lines(lines)
        .filter(is_valid())
        .groupBy("day_folder", band.alias("band"))
        .agg(
            count("*").alias("line_count"),
            F.sum("total_duration_sec").alias("total_duration_sec"),
        )
    )
    folder_line_count = F.sum("line_count").over(Window.partitionBy("day_folder"))
    return band_totals.withColumn("share", col("line_count") / folder_line_count)


def compute_marker_backlog(
    lines: DataFrame, events: DataFrame, markers: Markers, now: datetime
) -> DataFrame:
    """Return the marker lag and the pending, future and hidden input row counts for both incremental jobs.

    Hidden rows arrived after the marker but have an event time at or before the job's resume point.
    """
    now = as_utc(now)

    def compute_job_backlog(
        job_name: str, df: DataFrame, arrival_column: str, overlap: timedelta
    ) -> DataFrame:
        marker = markers.load(job_name, now)
        is_pending = col("event_time") > marker - overlap
        return df.agg(
            lit(job_name).alias("job_name"),
            lit(marker).alias("marker"),
            lit((now - marker) // timedelta(seconds=1)).cast("long").alias("lag_sec"),
            count_if(is_pending).alias("pending_rows"),
            count_if(col("event_time") > now).alias("future_rows"),
            count_if((col(arrival_column) > marker) & ~is_pending).alias("hidden_rows"),
        )

    silver_backlog = compute_job_backlog(
        BRONZE_TO_SILVER,
        parse_lines(lines).filter(is_valid()),
        "landed_at",
        LATENESS_ALLOWANCE,
    )
    return silver_backlog.unionByName(
        compute_job_backlog(SILVER_TO_GOLD, events, "ingested_at", timedelta(0))
    )
