"""Build shingle sets and blocking keys (`neighbourhoods`) for near-duplicate detection.

Unrelated texts all have a Jaccard distance of 1, so pivots cannot separate them. Prefix filtering separates them
first, with no false negatives: under any global shingle ordering, the prefixes of two similar sets must overlap.
Shingles are ordered by their first owner (smallest `doc_id`), descending. This sorts boilerplate last and gives the
shingles of a copied text the same key, so a document belongs to a few neighbourhoods instead of one per shingle.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from viewmill.llm.census import (
    BlockedCorpus,
    WindowIndex,
    resolve_owners,
    build_window_index,
)
from viewmill.llm.tasks import from_binary, sizes_to_offsets, to_binary
from viewmill.llm.words import Words, combine_hashes, mix64, shift_left

_SHINGLE_SET_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "shingles": pa.binary(),
        "neighbourhoods": pa.list_(pa.int64()),
    }
)


def build_shingle_sets(
    docs: DataFrame, shingle_words: int, min_shared_percent: int
) -> DataFrame:
    """Return `doc_id` and `n_shingles` for each row. `doc_id` must not be null.

    Rows sharing at least `min_shared_percent` of their shingles with other documents also get their sorted 64-bit
    `shingles`, a `digest` of that set, and their `neighbourhoods`. Only these rows can have a near duplicate.
    """
    corpus = BlockedCorpus(docs)
    shingler = _Shingler(
        shingle_words, min_shared_percent, corpus.buckets, corpus.id_type
    )
    responses = corpus.answer(corpus.scan(shingler.ask), shingler.first_owners)
    return corpus.revisit(
        responses, shingler.describe, from_arrow_schema(_SHINGLE_SET_SCHEMA)
    )


@dataclass(frozen=True)
class _Shingler:
    shingle_words: int
    percent: int
    buckets: int
    id_type: np.dtype

    @property
    def claim(self) -> np.dtype:
        # Shingles with colliding 32-bit keys share an owner. The ordering is still global, so no matches are missed.
        return np.dtype([("key", "<u4"), ("owner", self.id_type)])

    @property
    def nobody(self) -> int:
        return np.iinfo(self.id_type).max

    def ask(self, block: pa.Table) -> pa.Table:
        """Build lookup requests pairing each distinct shingle with its first owner in the block."""
        _, _, index = self._shingles(block)
        return index.send(block["block"][0].as_py(), index.claims(self.claim))

    def first_owners(self, payloads: pa.ChunkedArray) -> pa.Array:
        """Return the first owner of each shingle found in multiple blocks, or the `nobody` sentinel otherwise."""
        claims, offsets = from_binary(payloads, self.claim)
        first_owners, block_counts = resolve_owners(claims)
        first_owners[block_counts == 1] = self.nobody
        return to_binary(first_owners, offsets)

    def describe(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        """Build one shingle set row per document in the block."""
        shingles, offsets, index = self._shingles(block)
        global_owners, _ = from_binary(responses["payload"], self.id_type)
        owners = np.minimum(global_owners, index.first_owners)[index.entry_of]
        is_shared = (
            (global_owners != self.nobody) | (index.first_owners != index.last_owners)
        )[index.entry_of]
        rows = []
        for doc_id, (start, end) in zip(block["doc_id"].to_pylist(), pairwise(offsets)):
            distinct, positions = np.unique(shingles[start:end], return_index=True)
            row = {"doc_id": doc_id, "n_shingles": len(distinct)}
            positions = start + positions[is_shared[start + positions]]
            min_overlap = -(-self.percent * len(distinct) // 100)
            if 0 < min_overlap <= len(positions):
                # Prefix filter: any qualifying overlap includes a shingle beyond the `min_overlap - 1` oldest.
                row["neighbourhoods"] = np.unique(
                    np.sort(owners[positions])[min_overlap - 1 :]
                ).tolist()
                row["shingles"] = distinct.tobytes()
                row["digest"] = xxhash.xxh3_128_digest(row["shingles"])
            rows.append(row)
        return pa.Table.from_pylist(rows, _SHINGLE_SET_SCHEMA)

    def _shingles(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray, WindowIndex]:
        """Return all shingle fingerprints (including duplicates), their row offsets and their window index."""
        words = Words(block["text"], fold_ascii_case=True)
        shingles = hashes = words.fingerprints()
        remaining = words.remaining()
        for shift in range(1, self.shingle_words):
            shingles = combine_hashes(
                shingles, shift_left(hashes, shift) * (remaining > shift)
            )
        is_start = remaining >= self.shingle_words
        is_start[words.offsets[:-1][words.counts > 0]] = True
        shingles = shingles[is_start]
        offsets = sizes_to_offsets(is_start)[words.offsets]
        owners = np.repeat(
            block["doc_id"].to_numpy().astype(self.id_type), np.diff(offsets)
        )
        # Blocks and buckets must identify shingles by the same key, or they would resolve different owners.
        buckets = mix64(shingles) % np.uint64(self.buckets)
        keys = (buckets << np.uint64(32)) | shingles.astype(np.uint32)
        return (
            shingles,
            offsets,
            build_window_index(keys, buckets, owners, self.buckets),
        )
