"""Data lake layout: the tables under a single storage root."""

from pyspark.sql import SparkSession

from viewmill import schemas
from viewmill.sources.bronze import Bronze
from viewmill.sources.erasures import ErasableTable
from viewmill.sources.files import Folder
from viewmill.sources.progress import Markers, RunLog
from viewmill.sources.serving import ServedTable
from viewmill.sources.tables import DatePartitionedTable


class Lake:
    """All tables and folders that jobs read and write under `root`, such as `s3a://bucket/viewing`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        if not root or not root.strip().strip("/"):
            raise ValueError("the storage root must not be empty")
        self.spark = spark
        self.root = Folder(spark, root)
        self.bronze = Bronze(self.root / "bronze")
        self.silver = ErasableTable(self.root / "silver/events", schemas.SILVER)
        self.summaries = DatePartitionedTable(
            self.root / "gold/daily_summaries", schemas.DAILY_SUMMARY
        )
        self.reach = DatePartitionedTable(
            self.root / "gold/daily_reach", schemas.DAILY_REACH
        )
        self.gold = ServedTable(self.root / "gold/customer_rfm", schemas.GOLD)
        self.markers = Markers(self.root / "checkpoints")
        self.runs = RunLog(self.root / "runs")
        self.quarantine = self.root / "quarantine"
        self.streams = self.root / "streams"

    def follower(self, stream_name: str) -> Folder:
        """Return the state folder for a stream that consumes silver.

        A file stream would treat rewritten files as new data and double-count their rows. State is therefore
        scoped to a silver generation, so after a rewrite consumers reprocess the table from scratch.
        """
        return self.streams / f"{stream_name}.generation-{self.silver.generation}"

    def former_followers(self) -> list[Folder]:
        """List the stream state folders left over from earlier silver generations."""
        suffix = f".generation-{self.silver.generation}"
        return [
            self.streams / name
            for name in self.streams.find("*.generation-*")
            if not name.endswith(suffix)
        ]
