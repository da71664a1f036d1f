"""Vector bin packing of training examples under limits on tokens, segments and loss tokens.

Sequences are filled one at a time by greedily choosing, among the pieces that fit, the one whose demand vector has the
largest dot product with the remaining capacity (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011). Pieces
are hash-partitioned into pools of a few thousand. Each pool is a uniform sample of the corpus, packed independently.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from viewmill.llm.tasks import iter_text_slices, ensure_library_shipped
from viewmill.llm.tokens import TOKEN_ID_DTYPE, broadcast_tokenizer, text_encoder

_INTEGER_COLUMNS = ("doc_id", "start", "doc_tokens")
_PIECE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_INTEGER_COLUMNS, pa.int64()),
        "ids": pa.binary(),
        "loss_mask": pa.binary(),
    }
)
_PLACEMENT_FIELDS = dict.fromkeys(
    ("length", "loss_tokens", "sequence_id", "offset"), pa.int64()
)
_PACKED_SCHEMA = pa.unify_schemas([_PIECE_SCHEMA, pa.schema(_PLACEMENT_FIELDS)])


@dataclass(frozen=True)
class SequenceLimits:
    """Per-sequence capacity. Gaps larger than `max_gap` tokens are filled by splitting a piece; None disables this."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024
    max_gap: int | None = None

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("limits must be positive")


@dataclass(frozen=True)
class _Piece:
    """A contiguous slice of an example's token ids, with one loss mask byte per token (1 if included in the loss)."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes
    loss_mask: bytes

    def __len__(self) -> int:
        return len(self.loss_mask)

    def demand(self) -> tuple[int, int, int]:
        return len(self), 1, self.loss_mask.count(1)

    def part(self, offset: int, max_tokens: int, max_loss_tokens: int) -> Self:
        """Return the longest slice starting at `offset` that stays within both limits."""
        mask = self.loss_mask[offset : offset + max_tokens]
        if mask.count(1) > max_loss_tokens:
            mask = mask[: np.flatnonzero(np.frombuffer(mask, bool))[max_loss_tokens]]
        ids = self.ids[
            offset
            * TOKEN_ID_DTYPE.itemsize : (offset + len(mask))
            * TOKEN_ID_DTYPE.itemsize
        ]
        return replace(self, start=self.start + offset, ids=ids, loss_mask=mask)

    def cut(self, limits: SequenceLimits) -> Iterator[Self]:
        """Split into the fewest contiguous pieces that each fit in an empty sequence."""
        offset = 0
        while offset < len(self):
            yield (piece := self.part(offset, limits.tokens, limits.loss_tokens))
            offset += len(piece)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    limits: SequenceLimits = SequenceLimits(),
    end_id: int = 0,
    pool_pieces: int = 4096,
) -> DataFrame:
    """Tokenize each `text`, append `end_id` and pack into sequences, with every token included in the loss.

    Returns one row per piece: `doc_id`, its `start` within the example's `doc_tokens`, `ids`, `loss_mask`, `length`,
    `loss_tokens`, and its placement (`sequence_id` and `offset`). Sequence ids are unique but not consecutive.
    Every token belongs to exactly one piece, and examples that exceed a limit are split. Null text is treated as
    empty, rows with a null or duplicate `doc_id` are packed like any other, and other columns are ignored.
    """
    input_df = ensure_library_shipped(docs).select(
        col("doc_id").cast("long"), col("text").cast("string")
    )
    chunk_fn = partial(
        _chunk_documents,
        broadcast_tokenizer(docs.sparkSession, tokenizer_path),
        end_id,
        limits,
    )
    return _pack(
        input_df.mapInArrow(chunk_fn, from_arrow_schema(_PIECE_SCHEMA)),
        _estimate_pool_count(input_df, limits, pool_pieces),
        limits,
    )


def pack_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    limits: SequenceLimits = SequenceLimits(),
    end_id: int = 0,
    pool_pieces: int = 4096,
    loss_role: str = "assistant",
) -> DataFrame:
    """Pack conversations (`conv_id`, `turn`, `role`, `text`), including only `loss_role` turns in the loss.

    The output schema matches `pack_documents`, with `conv_id` in place of `doc_id`. Each turn ends with `end_id`.
    Ties on `turn` are broken by role and text, nulls first, and a turn with a null `conv_id` is treated as its own
    conversation. As with documents, each conversation must fit in a task's memory.
    """
    input_df = ensure_library_shipped(turns).select(
        col("conv_id").cast("long"), "turn", "role", col("text").cast("string")
    )
    partitioned_df = input_df.repartition(coalesce("conv_id", xxhash64("turn", "text")))
    is_loss_role = col("role").eqNullSafe(loss_role).alias("bears_loss")
    sorted_df = partitioned_df.sortWithinPartitions(*input_df.columns).select(
        "conv_id", "text", is_loss_role
    )
    chunk_fn = partial(
        _chunk_conversations,
        broadcast_tokenizer(turns.sparkSession, tokenizer_path),
        end_id,
        limits,
    )
    packed_df = _pack(
        sorted_df.mapInArrow(chunk_fn, from_arrow_schema(_PIECE_SCHEMA)),
        _estimate_pool_count(input_df, limits, pool_pieces),
        limits,
    )
    return packed_df.withColumnRenamed("doc_id", "conv_id")


def _estimate_pool_count(
    df: DataFrame, limits: SequenceLimits, pool_pieces: int
) -> int:
    """Estimate the pool count assuming a worst case of one token per byte, to avoid tokenizing the text twice."""
    row_count, total_bytes = df.agg(count("*"), F.sum(octet_length("text"))).first()
    return max(
        1,
        ceil(
            (row_count + (total_bytes or 0) / min(limits.tokens, limits.loss_tokens))
            / pool_pieces
        ),
    )


def _to_record_batch(examples: list[_Piece], limits: SequenceLimits) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [vars(piece) for example in examples for piece in example.cut(limits)],
        _PIECE_SCHEMA,
    )


def _build_example(
    example_id: int | None, turns: list[tuple[np.ndarray, bool]]
) -> _Piece:
    mask = b"".join(
        bytes([include_in_loss]) * len(ids) for ids, include_in_loss in turns
    )
    return _Piece(
        example_id, 0, len(mask), b"".join(ids.tobytes() for ids, _ in turns), mask
    )


def _chunk_documents(
    tokenizer: Broadcast,
    end_id: int,
    limits: SequenceLimits,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches):
        ids, offsets = text_encoder(tokenizer.value).encode(batch["text"], end_id)
        encoded_docs = zip(batch["doc_id"].to_pylist(), np.split(ids, offsets[1:-1]))
        yield _to_record_batch(
            [
                _build_example(doc_id, [(token_ids, True)])
                for doc_id, token_ids in encoded_docs
            ],
            limits,
        )


def _chunk_conversations(
    tokenizer: Broadcast,
    end_id: int,
    limits: SequenceLimits,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    current_conv_id, turns = None, []
    for batch in iter_text_slices(batches):
        ids, offsets = text_encoder(tokenizer.value).encode(batch["text"], end_id)
        encoded_turns = zip(
            np.split(ids, offsets[1:-1]), batch["bears_loss"].to_pylist()
        )
        examples = []
        for conv_id, turn in zip(batch["conv_id"].to_pylist(), encoded_turns):
            if turns and (conv_id is None or conv_id != current_conv_id):
                examples.append(_build_example(current_conv_id, turns))
                turns = []
            current_conv_id = conv_id
            turns.append(turn)
        yield _to_record_batch(examples, limits)
    yield _to_record_batch([_build_example(current_conv_id, turns)], limits)


def _pack(pieces_df: DataFrame, num_pools: int, limits: SequenceLimits) -> DataFrame:
    pooled_df = pieces_df.withColumn(
        "pool", pmod(xxhash64("doc_id", "start", "ids"), lit(num_pools))
    )
    return pooled_df.groupBy("pool").applyInArrow(
        lambda pool: _pack_pool(pool, limits), from_arrow_schema(_PACKED_SCHEMA)
    )


def _pack_pool(pool: pa.Table, limits: SequenceLimits) -> pa.Table:
    # Sort so that the result is independent of input row order and task retries are deterministic.
    sorted_pool = pool.select(_PIECE_SCHEMA.names).sort_by(
        [(name, "ascending") for name in _PIECE_SCHEMA.names]
    )
    sequences = _fill_sequences(
        [_Piece(**row) for row in sorted_pool.to_pylist()], limits
    )
    rows = []
    for sequence_id, sequence in enumerate(sequences, pool["pool"][0].as_py() << 32):
        offset = 0
        for piece in sequence:
            length, _, loss_tokens = piece.demand()
            rows.append(
                vars(piece)
                | dict(
                    zip(_PLACEMENT_FIELDS, (length, loss_tokens, sequence_id, offset))
                )
            )
            offset += length
    return pa.Table.from_pylist(rows, _PACKED_SCHEMA)


def _fill_sequences(
    pieces: list[_Piece], limits: SequenceLimits
) -> Iterator[list[_Piece]]:
    """Pack with the dot-product heuristic, normalising each dimension by its limit and weighting it by total demand."""
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    demands = np.array([piece.demand() for piece in pieces], float).T.copy()
    weights = demands.sum(axis=1) / capacity**3
    pending = np.ones(len(pieces), bool)
    while pending.any():
        remaining, sequence = capacity.copy(), []
        while remaining[0] and remaining[1] and pending.any():
            fits = pending & (demands[0] <= remaining[0]) & (demands[2] <= remaining[2])
            if fits.any():
                best_idx = (((weights * remaining) @ demands) * fits).argmax()
                piece, pending[best_idx] = pieces[best_idx], False
            elif (
                limits.max_gap is not None
                and remaining[0] > limits.max_gap
                and remaining[2]
            ):
                # Split the shortest piece, so that its remainder can fill a later gap without another split.
                best_idx = np.where(pending, demands[0], np.inf).argmin()
                piece = pieces[best_idx].part(0, int(remaining[0]), int(remaining[2]))
                pieces[best_idx] = pieces[best_idx].part(
                    len(piece), limits.tokens, limits.loss_tokens
                )
                demands[:, best_idx] = pieces[best_idx].demand()
            else:
                break
            sequence.append(piece)
            remaining -= piece.demand()
        yield sequence
