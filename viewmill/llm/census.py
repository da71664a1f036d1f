"""Detect and locate duplicate word windows (n-grams) across a corpus.

Emitting one row per window would shuffle many times the corpus size. Instead, documents are hash-partitioned once
into blocks of a few megabytes. Each block packs its distinct fingerprints into one request per hash bucket, each
bucket responds in request order, and the responses are cogrouped with the original block, reusing its shuffle files.
This limits skew: even a window that makes up a third of the corpus adds only one entry per block to its bucket.
The whole exchange is a single lazy plan that Spark can recompute.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from viewmill.llm.tasks import (
    SLICE_BYTES,
    find_run_boundaries,
    get_shuffle_partitions,
    to_binary,
    ensure_library_shipped,
)

MESSAGE_SCHEMA = "bucket long, block long, payload binary"

# Blocks shrink to increase parallelism, but need a minimum size because each one sends a message to every bucket.
MIN_BLOCK_BYTES = 512 << 10
_BLOCKS_PER_BUCKET = 2
_BLOCKS_PER_TASK = 8


def build_messages(
    buckets: np.ndarray | list[int], block: int, payloads: pa.Array | list[bytes]
) -> pa.Table:
    """Build the table of messages from one block to the given buckets."""
    block_ids = np.full(len(buckets), block, np.int64)
    return pa.table(
        {
            "bucket": pa.array(buckets, pa.int64()),
            "block": block_ids,
            "payload": pa.array(payloads, pa.binary()),
        }
    )


class BlockedCorpus:
    """Documents hash-partitioned into blocks: `doc_id`, `text`, `block` and any passthrough columns in `rest`."""

    def __init__(
        self, docs: DataFrame, passthrough_cols: list[str] | None = None
    ) -> None:
        extra_cols = (
            [struct(*passthrough_cols).alias("rest")] if passthrough_cols else []
        )
        df = ensure_library_shipped(docs).select(
            col("doc_id").cast("long"), col("text").cast("string"), *extra_cols
        )
        total_bytes, min_id, max_id = df.agg(
            F.sum(octet_length("text")), F.min("doc_id"), F.max("doc_id")
        ).first()
        total_bytes = total_bytes or 1
        num_blocks = max(
            ceil(total_bytes / SLICE_BYTES),
            min(2 * get_shuffle_partitions(docs), ceil(total_bytes / MIN_BLOCK_BYTES)),
        )
        self.buckets = ceil(num_blocks / _BLOCKS_PER_BUCKET)
        # Use the narrowest dtype that fits every ID while keeping its maximum value reserved.
        self.id_type = np.dtype(
            "<i4"
            if max(-(min_id or 0), max_id or 0) < np.iinfo(np.int32).max
            else "<i8"
        )
        self._tasks = max(
            ceil(num_blocks / _BLOCKS_PER_TASK), get_shuffle_partitions(docs)
        )
        block_id = pmod(xxhash64("doc_id", "text"), lit(num_blocks))
        self._blocks = df.withColumn("block", block_id).repartition(
            self._tasks, "block"
        )

    def scan(self, build_requests: Callable[[pa.Table], pa.Table]) -> DataFrame:
        """Apply `build_requests` to each block and return the resulting messages."""
        return self._blocks.groupBy("block").applyInArrow(
            lambda block: build_requests(_sort_block(block)), MESSAGE_SCHEMA
        )

    def answer(
        self,
        requests: DataFrame,
        build_responses: Callable[[pa.ChunkedArray], pa.Array],
    ) -> DataFrame:
        """Apply `build_responses` to each bucket's payloads. Negative buckets hold block-local state and pass through."""

        def process_bucket(bucket):
            if bucket["bucket"][0].as_py() < 0:
                return bucket
            return bucket.set_column(2, "payload", build_responses(bucket["payload"]))

        return (
            requests.repartition(self._tasks, "bucket")
            .groupBy("bucket")
            .applyInArrow(process_bucket, MESSAGE_SCHEMA)
        )

    def revisit(
        self,
        responses: DataFrame,
        process_block: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType | str = MESSAGE_SCHEMA,
    ) -> DataFrame:
        """Cogroup each block with its responses, sorted by bucket, and apply `process_block`."""
        cogrouped = self._blocks.groupBy("block").cogroup(
            responses.repartition(self._tasks, "block").groupBy("block")
        )
        return cogrouped.applyInArrow(
            lambda block, messages: process_block(
                _sort_block(block), messages.sort_by("bucket")
            ),
            schema,
        )


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort a block so word positions are the same on every pass, regardless of shuffle order."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


@dataclass(frozen=True)
class WindowIndex:
    """A block's distinct windows, sorted by bucket, with a mapping from each occurrence to its entry."""

    buckets: np.ndarray
    keys: np.ndarray
    first_owners: np.ndarray
    last_owners: np.ndarray
    entry_of: np.ndarray

    def send(self, block: int, values: np.ndarray) -> pa.Table:
        """Build one message per bucket containing the `values` of its entries."""
        bounds = find_run_boundaries(self.buckets)
        return build_messages(
            self.buckets[bounds[:-1]].astype(np.int64), block, to_binary(values, bounds)
        )

    def claims(self, dtype: np.dtype) -> np.ndarray:
        """Return a structured array of each entry's key, truncated to fit `dtype`, and its first owner in the block."""
        records = np.empty(len(self.keys), dtype)
        records["key"], records["owner"] = self.keys, self.first_owners
        return records


def build_window_index(
    keys: np.ndarray, bucket_hashes: np.ndarray, owners: np.ndarray, buckets: int
) -> WindowIndex:
    """Deduplicate window occurrences. `bucket_hashes` holds a second hash per window, used to assign its bucket."""
    key_order = np.argsort(keys)
    bounds = find_run_boundaries(keys[key_order])
    unique_indices, owners = key_order[bounds[:-1]], owners[key_order]
    bucket_ids = (bucket_hashes[unique_indices] % np.uint64(buckets)).astype(
        np.min_scalar_type(buckets)
    )
    bucket_order = np.argsort(bucket_ids, kind="stable")
    key_to_entry = np.empty_like(bucket_order)
    occurrence_to_entry = np.empty_like(key_order)
    key_to_entry[bucket_order] = np.arange(len(key_to_entry))
    occurrence_to_entry[key_order] = np.repeat(key_to_entry, np.diff(bounds))
    first_owners, last_owners = (
        ufunc.reduceat(owners, bounds[:-1])[bucket_order]
        for ufunc in (np.minimum, np.maximum)
    )
    return WindowIndex(
        bucket_ids[bucket_order],
        keys[unique_indices[bucket_order]],
        first_owners,
        last_owners,
        occurrence_to_entry,
    )


def count_blocks_per_key(keys: np.ndarray) -> np.ndarray:
    """For each key in a bucket, return the number of blocks that sent it."""
    _, inverse, block_counts = np.unique(keys, return_inverse=True, return_counts=True)
    return block_counts[inverse]


def resolve_owners(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each (key, owner) record in a bucket, return the key's minimum owner and how many blocks sent it."""
    _, inverse, block_counts = np.unique(
        records["key"], return_inverse=True, return_counts=True
    )
    owners = records["owner"].copy()
    first_owners = np.full(len(block_counts), owners.max())
    np.minimum.at(first_owners, inverse, owners)
    return first_owners[inverse], block_counts[inverse]
