"""A versioned table whose SQL catalog entries point to its latest version."""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame

from viewmill.sources.files import Folder
from viewmill.sources.tables import VersionedTable

_SERVED_NAMES_FILE = "_served.json"


class ServedTable(VersionedTable):
    """A versioned table that persists the names of its catalog tables and repoints them on every publish.

    Repointing is a single update to an external table's location, so readers see either the old or the new version.
    A table missing from the writer's catalog is not repointed, and its version is never reported as superseded.
    """

    def serve_as(self, table_name: str) -> None:
        """Create or repoint an external table so that it tracks the latest version."""
        spark, version = self.folder.spark, self.latest()
        location = self.folder_of(version).location
        if spark.catalog.tableExists(table_name):
            spark.sql(
                f"ALTER TABLE {table_name} SET LOCATION :location",
                {"location": location},
            )
        else:
            spark.catalog.createTable(table_name, location, "parquet", self.schema)
        self.folder.write_text(
            _SERVED_NAMES_FILE, json.dumps(self.served() | {table_name: version})
        )

    def served(self) -> dict[str, int]:
        """Return a mapping from each catalog table name to the version it points to."""
        return json.loads(self.folder.read_text(_SERVED_NAMES_FILE) or "{}")

    def publish(
        self,
        rows: DataFrame,
        version: int | None = None,
        notes: Mapping[str, str] | None = None,
    ) -> int:
        version = super().publish(rows, version, notes)
        for table_name in filter(self.folder.spark.catalog.tableExists, self.served()):
            self.serve_as(table_name)
        return version

    def superseded(self, keep: int) -> list[Folder]:
        served_folders = {self.folder_of(version) for version in self.served().values()}
        return [
            folder
            for folder in super().superseded(keep)
            if folder not in served_folders
        ]
