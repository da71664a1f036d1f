"""Exports: snapshots of a lake's inputs, each stored as four Parquet tables in one folder.

Every package has a `queries` module whose functions take `(spark, data_dir)` and run on such an export.
Reports read it directly; jobs that write run in a `Sandbox` populated from it.
"""

from dataclasses import dataclass
from datetime import UTC, date, datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.types import StructType

from viewmill import schemas
from viewmill.functions.clock import Period, from_micros
from viewmill.sources.lake import Lake
from viewmill.sources.progress import BRONZE_TO_SILVER, SILVER_TO_GOLD
from viewmill.sources.workspace import Workspace

# Default dates for queries: the period covered by the exported silver table,
# the period covered by the history export, and the cutoff time of the raw feed.
LOGGED_PERIOD = Period(date(2025, 6, 2), date(2025, 8, 31))
TODAY = LOGGED_PERIOD.last
SILVER_NOW = datetime(2025, 8, 31, 23, 59, tzinfo=UTC)
BACKFILL_PERIOD = Period.ending(TODAY, days=14)
FEED_NOW = datetime(2025, 9, 10, 23, 59, tzinfo=UTC)
FEED_TODAY = FEED_NOW.date()


@dataclass(frozen=True)
class Export:
    """Reader for the tables of an export."""

    spark: SparkSession
    data_dir: str

    def silver_events(self) -> DataFrame:
        """Read the silver events written by earlier loads, including duplicates."""
        return self._table("silver_events", schemas.SILVER)

    def bronze_lines(self) -> DataFrame:
        """Read the raw feed, one row per line, with its source file and landing time."""
        return self._table("bronze_lines", schemas.LINE)

    def backfill_docs(self) -> DataFrame:
        """Read the re-exported history as raw nested documents."""
        return self._table("backfill_docs", schemas.BATCHED_DOCUMENT)

    def markers(self) -> dict[str, datetime]:
        """Return the markers (high-water marks) of the two incremental jobs, omitting any job that has never run."""
        schema = schemas.record(job_name=schemas.TEXT, last_processed=schemas.TIMESTAMP)
        markers = self._table("job_markers", schema).select(
            "job_name", unix_micros("last_processed")
        )
        rows = markers.filter(
            col("job_name").isin(BRONZE_TO_SILVER, SILVER_TO_GOLD)
        ).collect()
        return {job: from_micros(micros) for job, micros in rows}

    def _table(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.data_dir}/{name}.parquet")


class Sandbox:
    """A temporary lake in the shared scratch folder, for running jobs on an export without modifying it."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.export = Export(spark, data_dir)
        self.workspace = Workspace(spark)
        self.lake = Lake(spark, self.workspace.folder.path)

    def with_bronze(self) -> Self:
        """Write the exported lines to their bronze day folders."""
        self.lake.bronze.land_lines(self.export.bronze_lines(), delivery="export")
        return self

    def with_silver(self) -> Self:
        """Load the exported events into the date-partitioned silver table."""
        self.lake.silver.append(self.export.silver_events())
        return self

    def with_markers(self) -> Self:
        """Restore the incremental jobs' markers from the export."""
        for job, last_processed in self.export.markers().items():
            self.lake.markers.save(job, last_processed)
        return self
