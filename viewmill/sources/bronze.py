"""The bronze layer: newline-delimited JSON files in one folder per upload date.

Uploaders write `YYYYMMDD/HHMMSS.json`. Spark can only write partition folders named `column=value`, so this
library writes to `day=YYYYMMDD/delivery=NAME/`. Readers support both layouts, including a mix of the two.
"""

import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import col, date_format, lit, regexp_extract, xxhash64

from viewmill.functions.clock import MINUTE, utc_date
from viewmill.schemas import DOCUMENT, LINE
from viewmill.sources.files import UNLIMITED_FILE_AGE_OPTIONS, Folder, empty_dataframe

# History is exported in three batches an hour.
BATCH_INTERVAL = 20 * MINUTE

_DAY_FOLDER_PATTERN = r"(?:day=)?(\d{8})"
_LOG_READ_OPTIONS = {
    "recursiveFileLookup": "true",
    "pathGlobFilter": "*.{json,json.gz,txt}",
}


@dataclass(frozen=True)
class Bronze:
    """Reader and writer for the raw logs under one folder."""

    folder: Folder

    def day_folders(
        self, first: date = date.min, last: date = date.max
    ) -> list[Folder]:
        """List the existing day folders from `first` to `last`, inclusive."""
        lower_bound, upper_bound = (
            day.isoformat().replace("-", "") for day in (first, last)
        )
        return [
            self.folder / name
            for name in self.folder.find("*")
            if (day := re.fullmatch(_DAY_FOLDER_PATTERN, name))
            and lower_bound <= day[1] <= upper_bound
        ]

    def read(self, first: date = date.min, last: date = date.max) -> DataFrame:
        """Read the lines in the day folders from `first` to `last`, ignoring missing and empty folders."""
        paths = [folder.path for folder in self.day_folders(first, last)]
        if not paths:
            return empty_dataframe(self.folder.spark, LINE)
        return _with_file_metadata(
            self.folder.spark.read.options(**_LOG_READ_OPTIONS).text(paths)
        )

    def stream(self) -> DataFrame:
        """Stream lines as files arrive, reading each file once."""
        self.folder.create()
        reader = self.folder.spark.readStream.options(
            **_LOG_READ_OPTIONS, **UNLIMITED_FILE_AGE_OPTIONS
        )
        lines = _with_file_metadata(reader.text(self.folder.path))
        return lines.filter(col("day_folder") != "")

    def land_lines(self, lines: DataFrame, delivery: str) -> None:
        """Write each `raw_line` unchanged into its `day_folder`."""
        self._writer(lines, ["raw_line"], col("day_folder"), delivery).text(
            self.folder.path
        )

    def land_documents(self, documents: DataFrame, delivery: str) -> None:
        """Write nested documents as JSON lines, partitioned by the UTC date of `batch_time`."""
        day = date_format(utc_date("batch_time"), "yyyyMMdd")
        self._writer(documents, DOCUMENT.names, day, delivery).json(
            self.folder.path, ignoreNullFields=False
        )

    @staticmethod
    def _writer(
        df: DataFrame, columns: list[str], day: Column, delivery: str
    ) -> DataFrameWriter:
        """Build a dynamic partition overwrite writer, so rewriting a delivery replaces only its own files per day."""
        return (
            df.select(*columns, day.alias("day"), lit(delivery).alias("delivery"))
            .write.partitionBy("day", "delivery")
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )


def _with_file_metadata(df: DataFrame) -> DataFrame:
    """Add each line's source file and landing time. Files have no line numbers, so `line_id` hashes path and text."""
    path = col("_metadata.file_path")
    return df.select(
        xxhash64(path, "value").alias("line_id"),
        regexp_extract(path, f"^.*/{_DAY_FOLDER_PATTERN}/", 1).alias("day_folder"),
        col("_metadata.file_name").alias("file_name"),
        col("_metadata.file_modification_time").alias("landed_at"),
        col("value").alias("raw_line"),
    )
