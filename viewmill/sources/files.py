"""Utilities for folders and small text files on any Hadoop-compatible file system."""

from dataclasses import dataclass, field
from typing import Self
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

# By default a file stream silently skips files over a week older than its newest file, such as restored files.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "365000d"}


@dataclass(frozen=True)
class Folder:
    """A local, HDFS or object-store folder, which need not exist yet."""

    spark: SparkSession = field(repr=False, compare=False)
    path: str

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.spark, f"{self.path.rstrip('/')}/{name}")

    def locate(self) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop `FileSystem` and `Path` for this folder."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    @property
    def location(self) -> str:
        """The fully qualified URI. A catalog would resolve a relative path against its warehouse directory."""
        file_system, path = self.locate()
        return file_system.makeQualified(path).toString()

    def exists(self) -> bool:
        """Return whether the path exists. Errors such as denied access are raised, not reported as False."""
        file_system, path = self.locate()
        return file_system.exists(path)

    def create(self) -> None:
        """Create the folder and its parents if they are missing."""
        file_system, path = self.locate()
        if not file_system.mkdirs(path):
            raise OSError(f"can't create {self.path}")

    def find(self, pattern: str) -> list[str]:
        """List the paths that match a glob pattern, sorted and relative to this folder."""
        file_system, path = (self / pattern).locate()
        depth = pattern.count("/") + 1
        matches = (
            status.getPath().toString() for status in file_system.globStatus(path) or []
        )
        return sorted("/".join(match.split("/")[-depth:]) for match in matches)

    def sizes(self, pattern: str) -> list[int]:
        """Return the size in bytes of each file under the folder that matches a glob pattern."""
        file_system, path = (self / pattern).locate()
        return [status.getLen() for status in file_system.globStatus(path) or []]

    def read_text(self, name: str) -> str | None:
        """Read a small text file in the folder, or return None if it doesn't exist."""
        file_system, path = (self / name).locate()
        if not file_system.exists(path):
            return None
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small file to a hidden temporary path, then rename it, so readers never see a partial write."""
        file_system, temp_path = (self / f".{name}.{uuid4().hex}").locate()
        if file_system.getScheme() == "file":
            # Skip the checksum file, so that the file stays readable after a manual edit.
            file_system = file_system.getRawFileSystem()
        stream = file_system.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

        hadoop = self.spark._jvm.org.apache.hadoop.fs
        options = self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            file_system.getUri(), file_system.getConf()
        )
        context.rename(temp_path, hadoop.Path(temp_path.getParent(), name), options)

    def read_partitions(
        self, relative_paths: list[str], schema: StructType
    ) -> DataFrame:
        """Read the given `column=value` Parquet partitions, or files within them, without listing other partitions."""
        if not relative_paths:
            return empty_dataframe(self.spark, schema)
        paths = [(self / relative_path).path for relative_path in relative_paths]
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimiser knows is empty, so it can eliminate joins and unions with it."""
    columns = [lit(None).cast(column.dataType).alias(column.name) for column in schema]
    return spark.range(1).select(columns).limit(0)
