"""A log of the rows a stream has processed, used for distinct counts without a watermark."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from viewmill.schemas import BIGINT, DATE, record
from viewmill.sources.files import Folder
from viewmill.sources.tables import DatePartitionedTable


class LineLog:
    """An append-only log of rows tagged with their batch ID and partitioned by date.

    Each batch reads only earlier batches, so duplicates appended by a replay don't affect distinct counts.
    """

    def __init__(self, folder: Folder, schema: StructType) -> None:
        self.table = DatePartitionedTable(
            folder, record(schema, batch_id=BIGINT, date_partition=DATE)
        )

    def add(self, batch_id: int, df: DataFrame) -> set[date | None]:
        """Append a batch's rows and return the `date_partition` values written."""
        return self.table.append(
            df.withColumn("batch_id", lit(batch_id).cast(BIGINT))
        ).days

    def before(self, batch_id: int, days: set[date | None]) -> DataFrame:
        """Read the rows logged by batches before `batch_id` in the given date partitions."""
        return self.table.read_days(days if batch_id else set()).filter(
            col("batch_id") < batch_id
        )
