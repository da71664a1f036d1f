"""Store token sequences as length-delimited binary records, with an offset index for random access.

A dataset is a folder containing `shards/*.records` and a Parquet `index`. All numbers are little-endian.

    record  = length (8 bytes), masked CRC-32 of the length (4), payload, masked CRC-32 of the payload (4)
    payload = doc_id (8), doc_id non-null flag (1), bytes per token id (1: two or four), token ids

The index defines which shards belong to the dataset. Each task attempt writes uniquely named files, and Spark commits
the index rows of only one attempt, so a lost executor leaves at worst an orphaned file.
"""

import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from math import ceil
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from viewmill.llm.tasks import (
    sizes_to_offsets,
    open_shared,
    get_shuffle_partitions,
    iter_text_slices,
    ensure_library_shipped,
    write_shared,
)
from viewmill.llm.tokens import TOKEN_ID_DTYPE, broadcast_tokenizer, text_encoder
from viewmill.sources.files import Folder
from viewmill.sources.workspace import Workspace

INDEX_SCHEMA = (
    "doc_id long, start long, n_tokens long, shard string, position long, size long"
)

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_HEADER = struct.Struct("<q?B")
_PAYLOAD_START = _LENGTH.size + _CHECKSUM.size
_RECORD_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
_READ_BATCH_SIZE = 1024

# Conventional CRC masking constant, added to the rotated checksum.
_MASK_DELTA = 0xA282EAD8


def masked_checksum(data: bytes) -> bytes:
    """Compute a CRC-32, rotated and offset so that it stays reliable for data with embedded checksums."""
    checksum = zlib.crc32(data)
    return _CHECKSUM.pack(
        (((checksum >> 15) | (checksum << 17)) + _MASK_DELTA) & 0xFFFFFFFF
    )


def serialize_record(doc_id: int | None, ids: np.ndarray) -> bytes:
    """Serialize a document id and its token ids as a binary record."""
    bytes_per_id = 2 if ids.max(initial=0) < 1 << 16 else 4
    payload = (
        _HEADER.pack(doc_id or 0, doc_id is not None, bytes_per_id)
        + ids.astype(f"<u{bytes_per_id}").tobytes()
    )
    length = _LENGTH.pack(len(payload))
    return length + masked_checksum(length) + payload + masked_checksum(payload)


def deserialize_record(record: bytes) -> tuple[int | None, np.ndarray]:
    """Return a record's document id and token ids. Raise ValueError if the record is corrupt or truncated."""
    length = record[: _LENGTH.size]
    payload = record[_PAYLOAD_START : -_CHECKSUM.size]
    if record[_LENGTH.size : _PAYLOAD_START] != masked_checksum(
        length
    ) or length != _LENGTH.pack(len(payload)):
        raise ValueError("a record's length is damaged, or the record is cut short")
    if record[-_CHECKSUM.size :] != masked_checksum(payload):
        raise ValueError("a record's content doesn't match its checksum")
    doc_id, has_id, bytes_per_id = _HEADER.unpack_from(payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{bytes_per_id}", offset=_HEADER.size
    ).astype(TOKEN_ID_DTYPE)


def write_records(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = 0,
    task_bytes: int = 64 << 20,
) -> None:
    """Tokenize each `text`, append `end_id`, and write a new dataset to `path` in ascending `doc_id` order.

    Every row becomes a record: null text is treated as empty, null ids sort first, and duplicate ids are adjacent.
    Other columns are ignored. Each task writes one shard from about `task_bytes` of text. In the index, `start` is
    the record's global token offset. `path` must be absolute and on storage accessible to both Spark and Arrow.
    """
    spark = docs.sparkSession
    folder = Folder(docs.sparkSession, path)
    if (folder / "index").exists():
        raise FileExistsError(f"{path} already holds a data set")
    (folder / "shards").create()
    input_df = ensure_library_shipped(docs).select(
        col("doc_id").cast("long"), col("text").cast("string")
    )
    total_bytes = input_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    sort_keys = ("doc_id", xxhash64("text"))
    num_partitions = max(get_shuffle_partitions(docs), ceil(total_bytes / task_bytes))
    sorted_df = input_df.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    write_fn = partial(
        _write_shard,
        (folder / "shards").path,
        broadcast_tokenizer(spark, tokenizer_path),
        end_id,
    )
    with Workspace(spark) as workspace:
        entries_df = workspace.save(sorted_df.mapInArrow(write_fn, INDEX_SCHEMA))
        shard_totals_df = entries_df.groupBy("shard").agg(
            F.sum("n_tokens").alias("tokens")
        )
        shard_offset = F.sum("tokens").over(Window.orderBy("shard")) - col("tokens")
        # Small enough to broadcast: one row per write task.
        shard_offsets_df = broadcast(
            shard_totals_df.select("shard", shard_offset.alias("earlier"))
        )
        index_df = entries_df.join(shard_offsets_df, "shard").withColumn(
            "start", col("start") + col("earlier")
        )
        index_df.select(entries_df.columns).write.parquet((folder / "index").path)


def _write_shard(
    folder: str, tokenizer: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream a partition to one shard file and yield its index entries. Shard names sort in partition order."""
    shard_name = f"{TaskContext.get().partitionId():08d}-{uuid4().hex[:12]}.records"
    doc_ids, token_counts, record_sizes = [], [], []

    def iter_records() -> Iterator[bytes]:
        for batch in iter_text_slices(batches):
            ids, offsets = text_encoder(tokenizer.value).encode(batch["text"], end_id)
            for doc_id, (start, end) in zip(
                batch["doc_id"].to_pylist(), pairwise(offsets.tolist())
            ):
                record = serialize_record(doc_id, ids[start:end])
                doc_ids.append(doc_id)
                token_counts.append(end - start)
                record_sizes.append(len(record))
                yield record

    write_shared(f"{folder}/{shard_name}", iter_records())
    if doc_ids:
        token_cols = {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "start": sizes_to_offsets(token_counts)[:-1],
            "n_tokens": token_counts,
        }
        location_cols = {
            "shard": [shard_name] * len(record_sizes),
            "position": sizes_to_offsets(record_sizes)[:-1],
            "size": record_sizes,
        }
        yield pa.record_batch(token_cols | location_cols)


def read_records(
    spark: SparkSession, path: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read each record's `doc_id`, `start`, `n_tokens` and `ids` using the offset index, verifying both checksums.

    With `shuffle_seed`, records are returned in a reproducible random order. Only the index is shuffled.
    """
    folder = Folder(spark, path)
    index_df = ensure_library_shipped(
        spark.read.schema(INDEX_SCHEMA).parquet((folder / "index").path)
    )
    sort_key = (
        col("start") if shuffle_seed is None else xxhash64("start", lit(shuffle_seed))
    )
    # The index is much smaller than the records, so partitioning by its size would give too little parallelism.
    num_partitions = max(1, index_df.select("shard").distinct().count())
    sorted_df = index_df.repartitionByRange(
        num_partitions, sort_key
    ).sortWithinPartitions(sort_key)
    return sorted_df.mapInArrow(
        partial(_read_index_entries, (folder / "shards").path),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def _read_index_entries(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, batch.num_rows, _READ_BATCH_SIZE):
            entries = batch.slice(offset, _READ_BATCH_SIZE).to_pylist()
            for shard, shard_entries in groupby(
                sorted(entries, key=itemgetter("start")), itemgetter("shard")
            ):
                with open_shared(f"{folder}/{shard}") as file:
                    for entry in shard_entries:
                        doc_id, ids = deserialize_record(
                            file.read_at(entry["size"], entry["position"])
                        )
                        entry.update(
                            doc_id=doc_id, n_tokens=len(ids), ids=ids.tobytes()
                        )
            yield pa.RecordBatch.from_pylist(entries, _RECORD_SCHEMA)
