"""Table maintenance: deduplication, small-file compaction, customer erasure, and partition and version retention."""

from collections.abc import Callable
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, create_map, lit, to_date

from viewmill.functions.clock import Period
from viewmill.functions.parsing import is_blank
from viewmill.functions.segments import recency_days
from viewmill.operators.dedup import VERSION_ORDER, earliest_first, one_per_event
from viewmill.operators.joins import (
    broadcast_if_small,
    semi_join,
    anti_join,
    approx_semi_join,
)
from viewmill.plans.silver import WINDOW_DAYS
from viewmill.sources.files import Folder
from viewmill.sources.lake import Lake
from viewmill.sources.tables import DatePartitionedTable, collect_distinct_days
from viewmill.sources.upserts import list_superseded_stream_folders
from viewmill.sources.workspace import materialize

# Viewing history is personal data, so it isn't retained for contracts that have been inactive for longer than this.
DORMANT_DAYS = 60


def compact(silver: DatePartitionedTable) -> DataFrame:
    """Deduplicate silver by event ID and compact small files. Among equal versions, the first ingested is kept.

    Only partitions with duplicate IDs or small files are rewritten, and deduplication targets only those IDs.
    Returns the duplicated IDs with the number of `copies` that each had.
    """
    events = silver.read()
    id_counts = events.groupBy("event_id").agg(count("*").alias("copies"))
    duplicates = materialize(id_counts.filter(col("copies") > 1))
    duplicate_ids = duplicates.select("event_id")
    candidates = (
        approx_semi_join(events, duplicate_ids)
        .select("event_id", "date_partition")
        .distinct()
    )
    if (
        affected_days := collect_distinct_days(semi_join(candidates, duplicate_ids))
        | silver.fragmented_days()
    ):
        deduplicate = partial(
            one_per_event, order=[*VERSION_ORDER, earliest_first("ingested_at")]
        )
        silver.revise_days(affected_days, duplicate_ids, deduplicate)
    return duplicates


def find_dormant_contracts(
    events: DataFrame, today: date, max_inactive_days: int = DORMANT_DAYS
) -> DataFrame:
    """Return the contracts with no views or uploads for more than `max_inactive_days` days.

    Ingestion time takes precedence over event time when available, since device clocks may be skewed.
    """
    last_activity = events.groupBy("contract").agg(
        F.max(coalesce("ingested_at", "event_time")).alias("last_heard")
    )
    return last_activity.filter(
        recency_days("last_heard", today) > max_inactive_days
    ).select("contract")


def erase_contracts(table: DatePartitionedTable, contracts: DataFrame) -> DataFrame:
    """Delete all rows for the given contracts, rewriting only the partitions that contain them.

    Returns an audit record: each `contract` that had rows, with its `erased_rows` and `days` counts.
    """
    contract_ids = materialize(contracts.select("contract").distinct())
    candidate_counts = (
        approx_semi_join(table.read(), contract_ids)
        .groupBy("contract", "date_partition")
        .count()
    )
    matched_counts = materialize(semi_join(candidate_counts, contract_ids))
    if affected_days := collect_distinct_days(matched_counts):
        table.replace_days(
            anti_join(table.read_days(affected_days), broadcast_if_small(contract_ids)),
            affected_days,
        )
    return matched_counts.groupBy("contract").agg(
        F.sum("count").alias("erased_rows"), count("*").alias("days")
    )


def erase_from_lake(
    lake: Lake, contracts: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Erase contracts from the daily summaries, current gold and silver, and return silver's audit record.

    Raw logs, earlier gold versions and streaming tables are not modified and keep the data until they expire.
    Later loads and merges will not restore the contracts' viewing history up to `now`.
    """
    contract_ids = materialize(contracts.select("contract"))
    lake.silver.refuse(contract_ids, now or datetime.now(UTC))
    erase_contracts(lake.summaries, contract_ids)
    if lake.gold.versions():
        lake.gold.publish(
            anti_join(lake.gold.read(), contract_ids),
            notes=lake.gold.notes(lake.gold.latest()),
        )
    # Erase from silver last, so that a retry after a failure can still find the dormant contracts there.
    return erase_contracts(lake.silver, contract_ids)


def list_expired_days(
    table: DatePartitionedTable, today: date, retention_days: int = WINDOW_DAYS
) -> list[date]:
    """List the partition dates older than the retention window. Future and null dates are never included."""
    cutoff_date = Period.ending(today, retention_days).first
    return [day for day in table.days() if day is not None and day < cutoff_date]


def list_expired_uploads(
    lake: Lake, today: date, retention_days: int = WINDOW_DAYS
) -> list[Folder]:
    """List the daily raw log folders older than the retention window."""
    return lake.bronze.day_folders(last=today - timedelta(days=retention_days))


def purge_expired(
    table: DatePartitionedTable,
    today: date,
    delete_folder: Callable[[Folder], None],
    retention_days: int = WINDOW_DAYS,
) -> list[date]:
    """Drop expired partitions without reading or rewriting any data, and return their dates.

    Deletion is left to the storage owner, so the caller supplies `delete_folder`.
    """
    expired_days = list_expired_days(table, today, retention_days)
    table.drop_days(expired_days, delete_folder)
    return expired_days


def list_superseded_folders(lake: Lake, keep_versions: int) -> list[Folder]:
    """List the folders of gold versions older than the last `keep_versions`, and of obsolete streaming state."""
    return (
        lake.gold.superseded(keep_versions)
        + list_superseded_stream_folders(lake.streams)
        + lake.former_followers()
    )


def count_rows_by_layer(lake: Lake) -> DataFrame:
    """Return the stored `row_count` per `layer` and `day`.

    Counts non-blank bronze lines by upload date, silver rows by partition date, and the rows of all stored
    gold versions by each version's as-of date.
    """
    lines = lake.bronze.read().filter(~is_blank(col("raw_line")))
    version_date_entries = [
        lit(item)
        for version in lake.gold.versions()
        for item in (str(version), lake.gold.notes(version).get("today"))
    ]
    gold_day = create_map(version_date_entries).cast("map<string, date>")[
        col("version").cast("string")
    ]
    layers = (
        lines.select(
            lit("bronze").alias("layer"), to_date("day_folder", "yyyyMMdd").alias("day")
        )
        .union(lake.silver.read().select(lit("silver"), "date_partition"))
        .union(lake.gold.read_versions().select(lit("gold"), gold_day))
    )
    return layers.groupBy("layer", "day").agg(count("*").alias("row_count"))
