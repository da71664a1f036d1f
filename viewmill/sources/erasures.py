"""An event table that prevents erased data from being re-ingested."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from viewmill.functions.clock import as_utc
from viewmill.operators.joins import broadcast_if_small
from viewmill.schemas import TEXT, TIMESTAMP, record
from viewmill.sources.tables import DatePartitionedTable, VersionedTable, WriteResult


class ErasableTable(DatePartitionedTable):
    """A table that filters every write against a list of erased contracts, as raw logs and exports retain their data.

    For an erased contract, only events with `erased_at < event_time <= ingested_at` are written. Events with a null
    or future event time are dropped, because they may predate the erasure.
    """

    @property
    def erasures(self) -> VersionedTable:
        """The table of erased contracts and their erasure times, with one version per erasure."""
        return VersionedTable(
            self._notes / "erasures", record(erased_contract=TEXT, erased_at=TIMESTAMP)
        )

    def refuse(self, contracts: DataFrame, erased_at: datetime) -> None:
        """Record an erasure, so that later writes drop the events of `contracts` up to `erased_at`."""
        erased_at_column = lit(as_utc(erased_at)).alias("erased_at")
        self.erasures.publish(
            contracts.select(col("contract").alias("erased_contract"), erased_at_column)
        )

    def _write(self, df: DataFrame, mode: str, **options: str) -> WriteResult:
        if self.erasures.versions():
            event_time = col("event_time")
            is_after_erasure = (
                (event_time > col("erased_at")) & (event_time <= col("ingested_at"))
            ).eqNullSafe(True)
            is_erased = (col("contract") == col("erased_contract")) & ~is_after_erasure
            df = df.join(
                broadcast_if_small(self.erasures.read_versions()),
                is_erased,
                "left_anti",
            )
        return super()._write(df, mode, **options)
