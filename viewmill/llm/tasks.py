"""Utilities for running NumPy and Arrow code in Spark tasks of bounded size."""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path
from uuid import uuid4
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import SparkContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

# Process text in slices of roughly this size, since per-word arrays use several times as much memory.
SLICE_BYTES = 4 << 20


def ensure_library_shipped(df: DataFrame) -> DataFrame:
    """Ensure the session's executors can import this library, and return `df` unchanged."""
    _ship_library(df.sparkSession.sparkContext)
    return df


@cache
def _ship_library(context: SparkContext) -> None:
    package = Path(__file__).parents[1]
    if not package.is_dir():
        # Imported from an archive passed to spark-submit, which has already distributed it.
        return
    archive = Path(tempfile.mkdtemp(prefix="viewmill-")) / "viewmill-library.zip"
    with ZipFile(archive, "w") as zip_file:
        for source in package.rglob("*.py"):
            zip_file.write(source, source.relative_to(package.parent))
    context.addPyFile(str(archive))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def iter_text_slices(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with roughly `slice_bytes` of data in `column`."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in pairwise(
            find_run_boundaries(sizes_to_offsets(sizes)[:-1] // slice_bytes)
        ):
            yield batch.slice(start, end - start)


def map_column(
    df: DataFrame,
    source: str,
    target: StructField,
    convert: Callable[[pa.Array], pa.Array],
    keep: bool = False,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace `target` by applying `convert` to slices of `source`. Drop `source` unless `keep` is set."""
    df = ensure_library_shipped(df).drop(target.name)
    source_index = df.columns.index(source)
    passthrough = [i for i in range(len(df.columns)) if keep or i != source_index]
    schema = StructType([*(df.schema[i] for i in passthrough), target])

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, str(source_index), slice_bytes):
            yield pa.record_batch(
                [*batch.select(passthrough).columns, convert(batch[source_index])],
                schema.names,
            )

    # Rename columns to their positions, since mapInArrow does not support names containing dots.
    return df.toDF(*map(str, range(len(df.columns)))).mapInArrow(
        convert_batches, schema
    )


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert the sizes of consecutive items to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the final end index."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack `values` into a binary array with one element per pair of consecutive offsets."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets.buffers()[1], data]
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into a flat `dtype` array and row offsets, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def write_shared(uri: str, parts: Iterable[bytes]) -> None:
    """Write to a hidden temp file on shared storage, then rename it, so a failed task leaves no partial output."""
    filesystem, path = FileSystem.from_uri(uri)
    directory, _, name = path.rpartition("/")
    temp_path = f"{directory}/.{name}.{uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for part in parts:
            stream.write(part)
    filesystem.move(temp_path, path)


def open_shared(uri: str) -> pa.NativeFile:
    """Open a file on shared storage for random-access reads."""
    filesystem, path = FileSystem.from_uri(uri)
    return filesystem.open_input_file(path)
