"""Parquet table layouts: date-partitioned and versioned."""

import json
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import reduce
from math import ceil
from secrets import randbelow

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, struct
from pyspark.sql.types import DataType, StructType

from viewmill.operators.joins import (
    transform_matching_rows,
    approx_semi_join,
    approx_anti_join,
)
from viewmill.schemas import BIGINT, record
from viewmill.sources.files import UNLIMITED_FILE_AGE_OPTIONS, Folder, empty_dataframe
from viewmill.sources.workspace import Workspace

# About 200 MB of silver rows.
MAX_ROWS_PER_FILE = 5_000_000
SMALL_FILE_BYTES = 8 << 20
REWRITTEN_FILE_BYTES = 64 << 20

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ADDED_COLUMNS_FILE = "added_columns.json"
_GENERATION_FILE = "generation.txt"
_APPENDS_FILE = "appends.txt"
_PURGES_FILE = "purges.txt"
_PUBLISHED = "_PUBLISHED"


def collect_distinct_days(rows: DataFrame) -> set[date | None]:
    """Collect the distinct `date_partition` values. With one value per day, the result stays small."""
    return _unpack_day_set(rows.agg(_day_set_agg()).first()["days"])


def _day_set_agg() -> Column:
    # Wrap the date in a struct because collect_set drops nulls.
    return collect_set(struct("date_partition")).alias("days")


def _unpack_day_set(day_structs: list) -> set[date | None]:
    return {day for (day,) in day_structs}


def _by_day(rows: DataFrame) -> DataFrame:
    """Rebalance by date to reduce the number of output files; adaptive execution splits skewed partitions."""
    return rows.hint("rebalance", "date_partition")


@dataclass(frozen=True)
class WriteResult:
    """The number of rows written and the date partitions they were written to."""

    rows: int
    days: set[date | None]


@dataclass(frozen=True)
class DatePartitionedTable:
    """Plain Parquet partitioned by `date_partition`, readable by any engine. A missing table reads as empty."""

    folder: Folder
    declared: StructType

    @property
    def schema(self) -> StructType:
        """The declared columns, followed by any added through schema evolution."""
        return record(self.declared, self._added_columns())

    @property
    def generation(self) -> int:
        """A counter that increases on overwrites but not on appends."""
        return int(self._notes.read_text(_GENERATION_FILE) or 0)

    @property
    def appends(self) -> int:
        """The number of appends attempted."""
        return int(self._notes.read_text(_APPENDS_FILE) or 0)

    @property
    def id_index(self) -> Folder:
        """The location of the table's event ID index, if it has one."""
        return self._notes / "ids"

    @property
    def revision(self) -> str:
        """A token describing the table's current state, for later use with `only_grew_since`."""
        return " ".join(
            [
                f"{self.generation}.{self._notes.read_text(_PURGES_FILE) or 0}",
                *map(str, self.days()),
            ]
        )

    def only_grew_since(self, revision: str) -> bool:
        """Check whether the table has been append-only since `revision`. Also detects externally deleted partitions."""
        return set(revision.split()) <= set(self.revision.split())

    @property
    def _notes(self) -> Folder:
        # Store metadata in a sibling folder, because an overwrite clears the table's own folder.
        return Folder(self.folder.spark, f"{self.folder.path.rstrip('/')}.notes")

    def add_columns(self, **columns: DataType) -> None:
        """Add columns to the schema for all subsequent reads and writes. They read as null in files that lack them."""
        new_columns = {
            name: data_type
            for name, data_type in columns.items()
            if name not in self.schema.names
        }
        self._notes.write_text(
            _ADDED_COLUMNS_FILE, record(self._added_columns(), **new_columns).json()
        )

    def days(self) -> list[date | None]:
        """List the dates that have a partition folder; None represents the null partition."""
        values = (
            name.partition("=")[2] for name in self.folder.find("date_partition=*")
        )
        return [
            None if value == _NULL_PARTITION else date.fromisoformat(value)
            for value in values
        ]

    def folder_of(self, day: date | None) -> Folder:
        """Return the partition folder for `day`."""
        return self.folder / _partition_name(day)

    def read(
        self, day_filter: Callable[[date | None], bool] | None = None
    ) -> DataFrame:
        """Read the whole table, or only the partitions that match `day_filter`."""
        schema = self.schema
        if day_filter is None and self.folder.exists():
            df = self.folder.spark.read.schema(schema).parquet(self.folder.path)
        else:
            partition_names = [
                _partition_name(day)
                for day in self.days()
                if day_filter is None or day_filter(day)
            ]
            df = self.folder.read_partitions(partition_names, schema)
        return df.select(schema.names)

    def read_days(self, days: set[date | None]) -> DataFrame:
        """Read the given date partitions."""
        return self.read(lambda day: day in days)

    def read_since(self, start_date: date) -> DataFrame:
        """Read the partitions dated on or after `start_date`."""
        return self.read(lambda day: day is not None and day >= start_date)

    def files(self) -> set[str]:
        """List the data files. An append only adds files, so diffing two listings identifies its output."""
        return set(self.folder.find("date_partition=*/*.parquet"))

    def fragmented_days(self) -> set[date | None]:
        """Return the date partitions that have multiple files averaging less than `SMALL_FILE_BYTES`."""
        by_day = {day: self.folder_of(day).sizes("*.parquet") for day in self.days()}
        return {
            day
            for day, sizes in by_day.items()
            if len(sizes) > 1 and sum(sizes) < len(sizes) * SMALL_FILE_BYTES
        }

    def read_files(self, paths: set[str]) -> DataFrame:
        """Read the given data files."""
        schema = self.schema
        return self.folder.read_partitions(sorted(paths), schema).select(schema.names)

    def stream(self) -> DataFrame:
        """Stream the table, reading each file once as it is added. Only correct within a single `generation`."""
        self.folder.create()
        # Micro-batches have the partition column last, which Spark can't infer while the table is still empty.
        schema = StructType(
            sorted(self.schema, key=lambda field: field.name == "date_partition")
        )
        return (
            self.folder.spark.readStream.options(**UNLIMITED_FILE_AGE_OPTIONS)
            .schema(schema)
            .parquet(self.folder.path)
        )

    def append(self, rows: DataFrame) -> WriteResult:
        """Append rows as new files. Existing files are unchanged, and empty input creates no data files."""
        self._notes.write_text(_APPENDS_FILE, str(self.appends + 1))
        return self._write(_by_day(self._conformed(rows)), "append")

    def replace(self, rows: DataFrame) -> WriteResult:
        """Overwrite the whole table with `rows`, which must not be read from this table."""
        return self._overwrite(_by_day(self._conformed(rows)), "static")

    def replace_days(
        self, rows: DataFrame, days: Iterable[date | None] = ()
    ) -> WriteResult:
        """Overwrite the partitions present in `rows` and truncate any others in `days`, leaving the rest unchanged.

        `rows` may be read from this table: Spark replaces the partitions only after every task has finished.
        """
        return self._swap_days(_by_day(self._conformed(rows)), days)

    def revise_days(
        self,
        days: set[date | None],
        keys_df: DataFrame,
        step: Callable[[DataFrame], DataFrame],
    ) -> WriteResult:
        """Rewrite and compact `days`, applying `step`, which may add rows but changes only those matching `keys_df`.

        `keys_df` must be materialized. A large partition's rows are already colocated, so only the output of `step`
        is shuffled to it. Its remaining rows are copied from the old files to the new ones without a shuffle.
        """
        sizes = {
            day: sum(self.folder_of(day).sizes("*.parquet"))
            for day in self.days()
            if day in days
        }
        file_counts = {
            day: ceil(size / REWRITTEN_FILE_BYTES)
            for day, size in sizes.items()
            if size >= SMALL_FILE_BYTES
        }
        if not file_counts:
            return self.replace_days(
                transform_matching_rows(self.read_days(days), keys_df, step), days
            )
        with Workspace(self.folder.spark) as workspace:
            staging_table = DatePartitionedTable(
                workspace.folder / "revised", self.schema
            )
            staging_result = staging_table.append(
                self._conformed(step(approx_semi_join(self.read_days(days), keys_df)))
            )

            def read_existing_and_staged(partition_days: set[date | None]) -> DataFrame:
                existing_df = self.read_files(
                    set(map(_partition_name, partition_days & sizes.keys()))
                )
                staged_df = staging_table.read_files(
                    set(map(_partition_name, partition_days & staging_result.days))
                )
                return existing_df.withColumn("_new", lit(False)).union(
                    staged_df.withColumn("_new", lit(True))
                )

            small_days_df = _by_day(
                read_existing_and_staged(
                    (days | staging_result.days) - file_counts.keys()
                )
            )
            large_day_dfs = (
                read_existing_and_staged({day}).coalesce(count)
                for day, count in file_counts.items()
            )
            merged_df = approx_anti_join(
                reduce(DataFrame.union, large_day_dfs, small_days_df),
                keys_df,
                exempt=col("_new"),
            )
            return self._swap_days(merged_df.drop("_new"), days)

    def drop_days(self, days: list[date], remove: Callable[[Folder], None]) -> None:
        """Drop the given partitions and the event ID index, using the storage owner's `remove` callback."""
        if not days:
            return
        # Bump the revision first, in case the deletion fails partway through.
        self._notes.write_text(
            _PURGES_FILE, str(int(self._notes.read_text(_PURGES_FILE) or 0) + 1)
        )
        for folder in filter(
            Folder.exists, [self.id_index, *map(self.folder_of, days)]
        ):
            remove(folder)

    def _swap_days(self, rows: DataFrame, days: Iterable[date | None]) -> WriteResult:
        write_result = self._overwrite(rows, "dynamic")
        for empty_day in set(days) - write_result.days:
            empty_df = empty_dataframe(self.folder.spark, self.schema).drop(
                "date_partition"
            )
            empty_df.write.mode("overwrite").parquet(self.folder_of(empty_day).path)
        return write_result

    def _overwrite(self, rows: DataFrame, scope: str) -> WriteResult:
        # Bump the generation before and after the write, so no consumer resumes from data read mid-overwrite.
        generation = self.generation
        self._notes.write_text(_GENERATION_FILE, str(generation + 1))
        write_result = self._write(rows, "overwrite", partitionOverwriteMode=scope)
        self._notes.write_text(_GENERATION_FILE, str(generation + 2))
        return write_result

    def _conformed(self, rows: DataFrame) -> DataFrame:
        added_schema = self._added_columns()
        defaults = {
            field.name: lit(None).cast(field.dataType)
            for field in added_schema
            if field.name not in rows.columns
        }
        return rows.withColumns(defaults).select(
            *self.declared.names, *added_schema.names
        )

    def _write(self, rows: DataFrame, mode: str, **options: str) -> WriteResult:
        observation = Observation()
        (
            # Metrics observed in the final stage are counted once per task, even if tasks are retried.
            rows.observe(observation, F.count("*").alias("rows"), _day_set_agg())
            .write.mode(mode)
            .options(maxRecordsPerFile=MAX_ROWS_PER_FILE, **options)
            # With the default attempt ID, this write would also commit task output left by a killed write.
            .option("mapreduce.job.application.attempt.id", 1 + randbelow(1 << 30))
            .partitionBy("date_partition")
            .parquet(self.folder.path)
        )
        metrics = observation.get
        return WriteResult(metrics["rows"], _unpack_day_set(metrics["days"]))

    def _added_columns(self) -> StructType:
        schema_json = self._notes.read_text(_ADDED_COLUMNS_FILE)
        return StructType.fromJson(json.loads(schema_json)) if schema_json else record()


def _partition_name(day: date | None) -> str:
    return f"date_partition={day or _NULL_PARTITION}"


@dataclass(frozen=True)
class VersionedTable:
    """A Parquet table stored as immutable, numbered versions, each visible only once fully written.

    A version is committed by its `_PUBLISHED` marker file, which is written last. Readers see either the
    old or the new version, and a failed write leaves the old one current. Assumes a single writer at a time.
    """

    folder: Folder
    schema: StructType
    partition_by: tuple[str, ...] = ()

    def versions(self) -> list[int]:
        """List the published versions, oldest first."""
        return sorted(self._numbers(f"version=*/{_PUBLISHED}"))

    def latest(self) -> int:
        """Return the latest published version number."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"nothing has been published in {self.folder.path}")
        return versions[-1]

    def folder_of(self, version: int) -> Folder:
        """Return the data folder for `version`."""
        return self.folder / f"version={version}"

    def has(self, version: int) -> bool:
        """Check whether `version` is published."""
        return (self.folder_of(version) / _PUBLISHED).exists()

    def notes(self, version: int) -> dict[str, str]:
        """Return the commit metadata of a published version."""
        return json.loads(self.folder_of(version).read_text(_PUBLISHED) or "{}")

    def publish(
        self,
        rows: DataFrame,
        version: int | None = None,
        notes: Mapping[str, str] | None = None,
    ) -> int:
        """Publish `rows` as `version` (default: the next one) and return its number. No-op if already published."""
        if version is None:
            version = max(self._numbers("version=*"), default=0) + 1
        if not self.has(version):
            folder = self.folder_of(version)
            rows = rows.select(self.schema.names)
            if self.partition_by:
                rows = rows.hint("rebalance", *self.partition_by)
            rows.write.mode("overwrite").partitionBy(list(self.partition_by)).parquet(
                folder.path
            )
            folder.write_text(_PUBLISHED, json.dumps(dict(notes or {})))
        return version

    def read(self, version: int | None = None) -> DataFrame:
        """Read a single version (default: the latest)."""
        if version is None:
            version = self.latest()
        elif not self.has(version):
            raise FileNotFoundError(
                f"version {version} isn't published in {self.folder.path}"
            )
        return self.read_versions([version]).select(self.schema.names)

    def read_versions(self, versions: Iterable[int] | None = None) -> DataFrame:
        """Read multiple versions (default: all published ones), including a `version` column."""
        partition_names = [
            f"version={number}"
            for number in (self.versions() if versions is None else versions)
        ]
        return self.folder.read_partitions(
            partition_names, record(self.schema, version=BIGINT)
        )

    def superseded(self, keep: int) -> list[Folder]:
        """List the folders older than the last `keep` published versions, including those of failed writes."""
        if keep < 1:
            raise ValueError("at least the latest version must be kept")
        return self.folders_before(min(self.versions()[-keep:], default=0))

    def folders_before(self, version: int) -> list[Folder]:
        """List the folders of all versions before `version`, whether published or not."""
        return [
            self.folder_of(number)
            for number in sorted(self._numbers("version=*"))
            if number < version
        ]

    def _numbers(self, pattern: str) -> list[int]:
        return [
            int(path.split("/")[0].partition("=")[2])
            for path in self.folder.find(pattern)
        ]
