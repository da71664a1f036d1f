"""Deduplicate passages across documents using prefix doubling, keeping the earliest document's copy.

A window can only be a duplicate if all of its sub-windows are. Short windows are counted first, and only those
found in multiple documents are doubled in length, as in Karp, Miller and Rosenberg (1972). A block is skipped once
it has no candidates left. The final level uses overlapping halves to reach the exact target length. Longer
duplicates are unions of these windows, so additional levels would not remove any more words.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from viewmill.llm.census import (
    BlockedCorpus,
    WindowIndex,
    count_blocks_per_key,
    build_messages,
    resolve_owners,
    build_window_index,
)
from viewmill.llm.tasks import from_binary, sizes_to_offsets, to_binary
from viewmill.llm.words import Words, combine_hashes, shift_left

_RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long"


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, initial_length: int = 4
) -> DataFrame:
    """Remove from `text` every sequence of `window` words that also occurs in a document with a smaller `doc_id`.

    All rows and other columns are preserved; `n_words` and `n_removed` are added or replaced. Words are removed
    with their trailing whitespace. Null texts and texts without duplicates are unchanged. Rows with the same ID
    are not deduplicated against each other, and null IDs sort last. Windows match when both a 64-bit fingerprint
    and an independently hashed bucket are equal, giving about one false positive per 10^13 windows.
    """
    if window < 1 or initial_length < 1:
        raise ValueError("window and first_level must be positive")
    schema = StructType.fromDDL(_RESULT_SCHEMA)
    passthrough_schema = docs.drop(*schema.names).schema
    corpus = BlockedCorpus(docs, [f"`{name}`" for name in passthrough_schema.names])
    lengths = [min(initial_length, window)]
    while lengths[-1] < window:
        lengths.append(min(2 * lengths[-1], window))
    levels = [
        _Level(length, window, corpus.buckets, corpus.id_type) for length in lengths
    ]

    requests = corpus.scan(levels[0].ask_all)
    for level, next_level in pairwise(levels):
        requests = corpus.revisit(
            corpus.answer(requests, _flag_shared_keys),
            partial(level.extend, next_level),
        )
    responses = corpus.answer(requests, levels[-1].seen_earlier)
    if not passthrough_schema.names:
        return corpus.revisit(responses, levels[-1].cut, schema)
    result = corpus.revisit(
        responses,
        levels[-1].cut,
        StructType.fromDDL(_RESULT_SCHEMA).add("rest", passthrough_schema),
    )
    return result.select("doc_id", "text", "rest.*", "n_words", "n_removed")


def _flag_shared_keys(payloads: pa.ChunkedArray) -> pa.Array:
    """Flag keys sent by multiple blocks. Keys are only 32 bits, since a collision just retains an extra candidate."""
    keys, offsets = from_binary(payloads, np.uint32)
    return to_binary(count_blocks_per_key(keys) > 1, offsets)


@dataclass(frozen=True)
class _Level:
    """Per-block and per-bucket operations for windows of a given `length`."""

    length: int
    window: int
    buckets: int
    id_type: np.dtype

    @property
    def claim(self) -> np.dtype:
        return np.dtype([("key", "<u8"), ("owner", self.id_type)])

    def ask_all(self, block: pa.Table) -> pa.Table:
        """Build the initial requests, treating every position where a full window fits as a candidate."""
        words = Words(block["text"])
        return self._ask(
            block, words, words.fingerprints(), words.remaining() >= self.window
        )

    def extend(
        self, next_level: "_Level", block: pa.Table, responses: pa.Table
    ) -> pa.Table:
        """Keep candidates whose sub-windows of this length all repeat, and build the next level's requests."""
        if not responses.num_rows:
            return build_messages([], 0, [])
        words = Words(block["text"])
        hashes = words.fingerprints()
        is_candidate, in_other_block = _decode_responses(responses, len(words))
        starts, index = self._inventory(block, words, hashes, is_candidate)
        is_repeated = np.zeros(len(words), bool)
        is_repeated[starts] = (
            in_other_block | (index.first_owners != index.last_owners)
        )[index.entry_of]
        for shift in range(self.window - self.length + 1):
            is_candidate &= shift_left(is_repeated, shift)
        return next_level._ask(block, words, hashes, is_candidate)

    def seen_earlier(self, payloads: pa.ChunkedArray) -> pa.Array:
        """Flag full windows that also occur in another block with a smaller document ID."""
        claims, offsets = from_binary(payloads, self.claim)
        first_owners, _ = resolve_owners(claims)
        return to_binary(first_owners < claims["owner"], offsets)

    def cut(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        """Remove words covered by a full window that occurs in an earlier document."""
        words = Words(block["text"])
        is_duplicate = np.zeros(len(words), bool)
        if responses.num_rows:
            is_candidate, seen_earlier = _decode_responses(responses, len(words))
            starts, index = self._inventory(
                block, words, words.fingerprints(), is_candidate
            )
            local_owners = index.first_owners[index.entry_of]
            is_duplicate[starts] = seen_earlier[index.entry_of] | (
                local_owners < self._owners(block, words)[starts]
            )
        remove_mask = _coverage_mask(is_duplicate, self.window)
        text = pc.if_else(
            block["text"].is_valid(), _remove_words(words, remove_mask), None
        )
        result = block.drop_columns(["block", "text"]).add_column(1, "text", text)
        result = result.add_column(2, "n_words", pa.array(words.counts))
        return result.add_column(
            3,
            "n_removed",
            pa.array(np.diff(sizes_to_offsets(remove_mask)[words.offsets])),
        )

    def _ask(
        self,
        block: pa.Table,
        words: Words,
        hashes: np.ndarray,
        is_candidate: np.ndarray,
    ) -> pa.Table:
        """Build lookup requests for the candidates' sub-windows, plus a state message with the candidate mask."""
        block_id = block["block"][0].as_py()
        if not is_candidate.any():
            return build_messages([], block_id, [])
        _, index = self._inventory(block, words, hashes, is_candidate)
        values = (
            index.claims(self.claim)
            if self.length == self.window
            else index.keys.astype(np.uint32)
        )
        state_message = build_messages(
            [-1 - block_id], block_id, [np.packbits(is_candidate).tobytes()]
        )
        return pa.concat_tables([state_message, index.send(block_id, values)])

    def _inventory(
        self,
        block: pa.Table,
        words: Words,
        hashes: np.ndarray,
        is_candidate: np.ndarray,
    ) -> tuple[np.ndarray, WindowIndex]:
        starts = np.flatnonzero(
            _coverage_mask(is_candidate, self.window - self.length + 1)
        )
        half = 1
        while 2 * half < self.length:
            hashes = combine_hashes(hashes, shift_left(hashes, half))
            half = 2 * half
        head = hashes[starts]
        tail = hashes[starts + self.length - half]
        owners = self._owners(block, words)[starts]
        return starts, build_window_index(
            combine_hashes(head, tail),
            combine_hashes(~tail, head),
            owners,
            self.buckets,
        )

    def _owners(self, block: pa.Table, words: Words) -> np.ndarray:
        ids = block["doc_id"].fill_null(np.iinfo(self.id_type).max).to_numpy()
        return np.repeat(ids.astype(self.id_type), words.counts)


def _decode_responses(
    responses: pa.Table, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's saved candidate mask and the lookup result for each entry in its window index."""
    packed_mask = np.frombuffer(responses["payload"][0].as_py(), np.uint8)
    return (
        np.unpackbits(packed_mask, count=n_words).view(bool),
        from_binary(responses["payload"][1:], bool)[0],
    )


def _coverage_mask(is_start: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of positions covered by a window of `length` beginning wherever `is_start` is set."""
    covered = is_start.copy()
    for shift in range(1, length):
        covered[shift:] |= is_start[:-shift]
    return covered


def _remove_words(words: Words, remove_mask: np.ndarray) -> pa.Array:
    """Return the texts with the masked words and their trailing whitespace removed."""
    text_ends = np.repeat(words.byte_offsets[1:], words.counts)
    starts = words.starts[remove_mask]
    ends = np.minimum(np.append(words.starts, len(words.data))[1:], text_ends)[
        remove_mask
    ]
    deltas = np.zeros(len(words.data) + 1, np.int8)
    deltas[starts] += 1
    deltas[ends] -= 1
    keep_mask = np.cumsum(deltas[:-1], dtype=np.int8) == 0
    bytes_removed_before = sizes_to_offsets(ends - starts)[
        np.searchsorted(starts, words.byte_offsets)
    ]
    return to_binary(
        words.data[keep_mask], words.byte_offsets - bytes_removed_before
    ).cast(pa.string())
