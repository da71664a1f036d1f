"""A merge-on-read Parquet table that supports streaming upserts without a full rewrite."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import BooleanType, StructType

from viewmill.operators.joins import approx_semi_join
from viewmill.schemas import record
from viewmill.sources.files import Folder
from viewmill.sources.tables import VersionedTable

# Two hours of five-minute batches.
SNAPSHOT_INTERVAL = 24


class UpsertTable:
    """Stores each batch's changed rows under its batch ID; reads return the latest row for each key.

    A batch reads only the state that precedes it, and publishing is idempotent, so a replay can't
    double-count. Changes are compacted into a snapshot every `snapshot_every` batches, which bounds the
    merge cost on read. A table without `keys` is append-only and needs no merge.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        keys: Sequence[str] = (),
        snapshot_every: int = SNAPSHOT_INTERVAL,
    ) -> None:
        self.schema = schema
        self.keys = list(keys)
        self.snapshot_every = snapshot_every
        self.changes = VersionedTable(
            folder / "changes", record(schema, deleted=BooleanType())
        )
        self.snapshots = VersionedTable(folder / "snapshots", schema)

    def read(
        self, before: int | None = None, lookup_keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Read the current state, or the state prior to the batch ID given in `before`.

        If `lookup_keys_df` gives values for some key columns, nearly all other rows are filtered out during the scan.
        """
        snapshot_versions, change_versions = self._parts(before)
        df = self.changes.read_versions(change_versions).unionByName(
            self.snapshots.read_versions(snapshot_versions).withColumn(
                "deleted", lit(False)
            )
        )
        if lookup_keys_df is not None:
            df = approx_semi_join(df, lookup_keys_df)
        if self.keys and len(snapshot_versions + change_versions) > 1:
            value_columns = [
                name for name in self.schema.names if name not in self.keys
            ]
            latest_record = max_by(struct(*value_columns, "deleted"), "version").alias(
                "latest"
            )
            df = (
                df.groupBy(*self.keys).agg(latest_record).select(*self.keys, "latest.*")
            )
        return df.filter(~col("deleted")).select(self.schema.names)

    def upsert(
        self, batch_id: int, updates_df: DataFrame, deleted: DataFrame | None = None
    ) -> None:
        """Atomically upsert `updates_df` and delete the keys in `deleted`. Keys must be unique across both."""
        changes_df = updates_df.select(*self.schema.names, lit(False).alias("deleted"))
        if deleted is not None:
            tombstones_df = deleted.select(*self.keys, lit(True).alias("deleted"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self.changes.publish(changes_df, batch_id)
        _, uncompacted_versions = self._parts(before=batch_id + 1)
        if len(uncompacted_versions) >= self.snapshot_every:
            self.snapshots.publish(self.read(before=batch_id + 1), batch_id)

    def superseded(self) -> list[Folder]:
        """List the folders no longer needed for reads or batch replays."""
        versions = self.snapshots.versions()
        if len(versions) < 2:
            return []
        return self.snapshots.folders_before(
            versions[-2]
        ) + self.changes.folders_before(versions[-2] + 1)

    def _parts(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the latest visible snapshot version, if any, and the change versions after it."""

        def list_visible_versions(table: VersionedTable) -> list[int]:
            return [
                version
                for version in table.versions()
                if before is None or version < before
            ]

        snapshot = list_visible_versions(self.snapshots)[-1:]
        return snapshot, [
            version
            for version in list_visible_versions(self.changes)
            if version > max(snapshot, default=-1)
        ]


def list_superseded_stream_folders(streams_root: Folder) -> list[Folder]:
    """List the superseded folders of all jobs' upsert tables under `streams_root`."""
    table_roots = (
        streams_root / path.removesuffix("/snapshots")
        for path in streams_root.find("*/*/snapshots")
    )
    return [
        folder
        for table_root in table_roots
        for folder in UpsertTable(table_root, record()).superseded()
    ]
