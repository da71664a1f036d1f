"""Bucketed index of stored event IDs, so deduplicating a load shuffles only the incoming rows, not history."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat, lit

from viewmill.operators.joins import approx_semi_join
from viewmill.operators.passes import cached
from viewmill.sources.tables import DatePartitionedTable, WriteResult

_COVERAGE_FILE = "coverage.json"


@dataclass(frozen=True)
class EventIdIndex:
    """An index of a table's `event_id` values, including null, registered in the catalog as `name`."""

    table: DatePartitionedTable
    name: str
    buckets: int

    def unseen(self, events_df: DataFrame) -> DataFrame:
        """Return the events not yet in the table. The input must be cached and deduplicated by ID."""
        keyed_df = events_df.withColumn("id_key", _non_null_join_key())
        # Prefilter the index to cut the per-bucket sort. The remaining rows are never shuffled, however many match.
        existing_ids_df = approx_semi_join(
            events_df.sparkSession.table(self.name), keyed_df.select("id_key")
        )
        return keyed_df.join(existing_ids_df.hint("merge"), "id_key", "left_anti").drop(
            "id_key"
        )

    def append_unseen(self, events_df: DataFrame) -> WriteResult:
        """Append new events to the table, then add their IDs to the index."""
        with cached(self.unseen(events_df)) as new_events_df:
            write_result = self.table.append(new_events_df)
            if write_result.rows:
                self._insert(new_events_df, overwrite=False)
        self._note_coverage()
        return write_result

    def rebuild(self) -> None:
        """Rebuild the index from the table's current event IDs."""
        self.table.id_index.write_text(_COVERAGE_FILE, "{}")
        self._insert(self.table.read(), overwrite=True)
        self._note_coverage()

    def _insert(self, events_df: DataFrame, overwrite: bool) -> None:
        keys_df = events_df.select(_non_null_join_key().alias("id_key")).distinct()
        keys_df.repartition(self.buckets, "id_key").write.insertInto(
            self.name, overwrite
        )

    def _note_coverage(self) -> None:
        coverage = {
            "revision": self.table.revision,
            "appends": self.table.appends,
            "buckets": self.buckets,
        }
        self.table.id_index.write_text(_COVERAGE_FILE, json.dumps(coverage))


@contextmanager
def known_ids(
    spark: SparkSession, table: DatePartitionedTable
) -> Iterator[EventIdIndex]:
    """Open a table's ID index, temporarily registering it in the catalog, which Spark requires for bucketed reads.

    The index is derived data, and its coverage metadata is written last. It is rebuilt, with one bucket per shuffle
    partition, after any table change it did not record: a rewrite, a purge, a direct append or a failed load.
    """
    coverage = json.loads(table.id_index.read_text(_COVERAGE_FILE) or "{}")
    is_current = coverage.get("appends") == table.appends and table.only_grew_since(
        coverage["revision"]
    )
    buckets = (
        coverage["buckets"]
        if is_current
        else int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    index = EventIdIndex(table, f"default.viewmill_ids_{uuid4().hex}", buckets)
    folder = table.id_index / "buckets"
    folder.create()
    storage_clause = (
        f"USING parquet CLUSTERED BY (id_key) INTO {buckets} BUCKETS LOCATION :location"
    )
    spark.sql(
        f"CREATE TABLE {index.name} (id_key STRING) {storage_clause}",
        {"location": folder.location},
    )
    try:
        if not is_current:
            index.rebuild()
        yield index
    finally:
        # Dropping an external table leaves its data files in place.
        spark.sql(f"DROP TABLE {index.name}")


def _non_null_join_key() -> Column:
    """Encode `event_id` as a non-null join key, since a null-safe join can't use bucketing."""
    return coalesce(concat(lit("="), "event_id"), lit(""))
