"""Scratch space on the cluster's shared storage, which survives executor loss.

This is the only module that deletes folders, and it deletes only within a workspace it created.
"""

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from typing import Self
from uuid import uuid4

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from viewmill.sources.files import Folder


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may go without."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return Folder(spark, checkpoint_dir)
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="viewmill-"))
    return Folder(spark, sc.getCheckpointDir())


class Workspace:
    """A uniquely named temporary folder on shared storage.

    When used as a context manager, it is deleted on exit. Otherwise it is kept until the process ends, because
    previously returned DataFrames may still read from it.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.folder = get_shared_folder(spark) / f"viewmill-{uuid4().hex}"
        self.folder.create()
        atexit.register(self._close_at_exit)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        atexit.unregister(self._close_at_exit)
        self.remove(self.folder)

    def save(self, df: DataFrame) -> DataFrame:
        """Write `df` to Parquet and read it back, truncating its lineage and giving Spark a known size."""
        path = (self.folder / f"table-{uuid4().hex}").path
        df.write.parquet(path)
        return self.folder.spark.read.schema(df.schema).parquet(path)

    @contextmanager
    def database(self) -> Iterator[str]:
        """Create a temporary catalog database in this workspace, yield its name, and drop it on exit."""
        spark = self.folder.spark
        name = f"viewmill_{uuid4().hex}"
        spark.sql(
            f"CREATE DATABASE {name} LOCATION :location",
            {"location": (self.folder / name).location},
        )
        try:
            yield name
        finally:
            spark.sql(f"DROP DATABASE {name} CASCADE")

    def remove(self, folder: Folder) -> None:
        """Recursively delete a folder in this workspace. Raise PermissionError for paths outside it."""
        root_path = f"{self.folder.path}/"
        target_path = f"{folder.path}/"
        if not target_path.startswith(root_path) or ".." in target_path.removeprefix(
            root_path
        ).split("/"):
            raise PermissionError(f"{folder.path} wasn't made by this workspace")
        file_system, path = folder.locate()
        file_system.delete(path, True)

    def _close_at_exit(self) -> None:
        # The JVM may have already shut down; cleanup is then left to the shared storage's retention policy.
        with suppress(Py4JError, ConnectionError):
            self.remove(self.folder)


def materialize(df: DataFrame) -> DataFrame:
    """Write an intermediate result to scratch storage so that downstream steps can reuse it."""
    return Workspace(df.sparkSession).save(df)
