"""Backfill silver from a re-export of historical events."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from viewmill.operators.cleaning import with_ingested_at, parse_documents
from viewmill.operators.joins import (
    broadcast_if_small,
    semi_join,
    anti_join,
    approx_semi_join,
)
from viewmill.plans.silver import clean_events
from viewmill.sources.tables import DatePartitionedTable, collect_distinct_days
from viewmill.sources.workspace import Workspace


def clean_backfill(documents: DataFrame) -> DataFrame:
    """Return valid events deduplicated by ID. Documents without an ID can't be matched, so they are dropped."""
    return clean_events(parse_documents(documents.filter(col("_id").isNotNull())))


def merge_backfill(
    silver: DatePartitionedTable,
    documents: DataFrame,
    ingested_at: datetime | None = None,
) -> DataFrame:
    """Upsert backfill events into silver, matching on `event_id` across all date partitions.

    Only partitions that gain or lose a row are rewritten. Returns each merged `event_id` with its `action`:
    'inserted' or 'updated'.
    """
    workspace = Workspace(documents.sparkSession)
    events = workspace.save(clean_backfill(documents))
    event_ids = broadcast_if_small(events.select("event_id"))
    candidates = approx_semi_join(silver.read(), events.select("event_id"))
    matched = workspace.save(
        semi_join(candidates.select("event_id", "date_partition").distinct(), event_ids)
    )

    def upsert_events(existing: DataFrame) -> DataFrame:
        return anti_join(existing, event_ids).unionByName(
            with_ingested_at(events, ingested_at), allowMissingColumns=True
        )

    affected_days = collect_distinct_days(
        matched.unionByName(events.select(matched.columns))
    )
    silver.revise_days(affected_days, events.select("event_id"), upsert_events)

    updated = matched.select("event_id", lit("updated").alias("action")).distinct()
    return (
        events.select("event_id")
        .join(updated, "event_id", "left")
        .fillna({"action": "inserted"})
    )
