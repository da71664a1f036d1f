"""Base class for streaming jobs, and a helper that replays a static table as a stream."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx, unix_micros
from pyspark.sql.streaming import StreamingQuery

from viewmill.functions.clock import from_micros
from viewmill.sources.files import Folder
from viewmill.sources.lake import Lake
from viewmill.sources.workspace import Workspace

REPLAY_BATCHES = 3


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output tables under one folder.

    After a failure, Spark may replay a batch with the same ID and rows, so `apply` must be
    idempotent.
    """

    # True if the source contains silver rows, False if it contains raw lines.
    reads_silver = False
    output_mode = "append"

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    def prepare(self, source: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `apply`."""
        return source

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the output tables with one micro-batch, which may be empty."""

    @abstractmethod
    def result(self, today: date) -> DataFrame:
        """Return the job's output across all completed batches, as of `today`."""

    def catch_up(self, source: DataFrame) -> None:
        """Resume from the checkpoint, process all available data in the streaming `source`, then stop."""
        self._start(source, self.apply).awaitTermination()

    def follow(self, lake: Lake, every: str | None = None) -> StreamingQuery:
        """Resume streaming from the lake's bronze or silver table.

        `every` is the trigger interval, e.g. "5 minutes". If omitted, process all available data and stop.
        """
        if not self.reads_silver:
            return self._start(lake.bronze.stream(), self.apply, every)
        generation = lake.silver.generation

        def apply_unless_rewritten(batch: DataFrame, batch_id: int) -> None:
            if lake.silver.generation != generation:
                raise RuntimeError(
                    "silver was rewritten while this stream followed it; start the stream again"
                )
            self.apply(batch, batch_id)

        return self._start(lake.silver.stream(), apply_unless_rewritten, every)

    def _start(
        self,
        source: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        every: str | None = None,
    ) -> StreamingQuery:
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(source)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", (self.folder / "checkpoint").path)
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )


def replay(
    df: DataFrame,
    arrival_col: str,
    catch_up: Callable[[DataFrame], None],
    batches: int = REPLAY_BATCHES,
) -> None:
    """Replay `df` through a streaming job in `arrival_col` order, keeping equal timestamps in the same batch.

    Rows are written as files in batches of roughly equal size. The job restarts from its checkpoint for each batch.
    """
    with Workspace(df.sparkSession) as workspace:
        feed_path = (workspace.folder / "feed").path
        for batch_filter in _split_arrival_ranges(df, arrival_col, batches):
            df.filter(batch_filter).write.mode("append").parquet(feed_path)
            catch_up(df.sparkSession.readStream.schema(df.schema).parquet(feed_path))


def _split_arrival_ranges(
    df: DataFrame, arrival_col: str, batches: int
) -> Iterator[Column]:
    fractions = [i / batches for i in range(1, batches + 1)]
    quantiles = (
        df.agg(percentile_approx(unix_micros(arrival_col), fractions, 100)).first()[0]
        or []
    )
    remaining_filter = lit(True)
    for upper_bound in map(from_micros, sorted(set(quantiles[:-1]))):
        yield remaining_filter & (col(arrival_col) <= upper_bound)
        remaining_filter = col(arrival_col) > upper_bound
    yield remaining_filter
