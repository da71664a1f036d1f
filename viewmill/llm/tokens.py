"""Batch tokenization. Words repeat often, so each distinct word is encoded only once."""

import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path
from unicodedata import ucd_3_2_0

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from viewmill.llm.tasks import from_binary, to_binary

# Columns named `ids` store token IDs as packed integers of this type.
TOKEN_ID_DTYPE = np.dtype("<u4")

_REMEMBERED_BYTES = 16 << 20
_MAX_CACHED_LENGTH = 40
_ENCODE_BATCH_SIZE = 4096
_DELIMITER_BYTES = b",.:;!?\n"

# Arrow overhead per cache entry: one offset for the chunk and one for its token IDs.
_OFFSET_BYTES = 12


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer's JSON definition to the executors. Its size depends only on the vocabulary."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


class ChunkCache:
    """Encodes text chunks that tokenize independently, storing short ones in a size-bounded cache.

    Each Python worker has its own cache, so entries are stored in Arrow arrays; a dict would be several times larger.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]]) -> None:
        self._encode = encode
        self._known = pa.record_batch(
            {"chunk": pa.array([], pa.string()), "ids": pa.array([], pa.large_binary())}
        )
        self._reused = np.empty(0, bool)
        # Lookup index: sorted hashes of the cached chunks and their corresponding row numbers.
        self._hashes = np.empty(0, np.int64)
        self._rows = np.empty(0, np.int32)

    def encode(
        self, chunks: pa.Array, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token IDs of all chunks, and `offsets` converted from chunk offsets to token offsets."""
        dict_encoded = chunks.dictionary_encode()
        distinct = dict_encoded.dictionary.cast(pa.string())
        texts = distinct.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(hash, texts), np.int64, len(texts))
        hits, rows = self._look_up(distinct, hashes)
        self._reused[rows] = True
        misses = np.delete(np.arange(len(texts)), hits)
        batches = (
            misses[start : start + _ENCODE_BATCH_SIZE]
            for start in range(0, len(misses), _ENCODE_BATCH_SIZE)
        )
        new_ids = pa.array(
            [ids for batch in batches for ids in self._encode(texts[batch].tolist())],
            pa.large_binary(),
        )
        encoded = pa.concat_arrays([self._known["ids"].take(rows), new_ids])
        positions = np.argsort(np.concatenate([hits, misses]))
        self._remember(
            pa.record_batch([distinct.take(misses), new_ids], self._known.schema),
            hashes[misses],
        )
        ids, chunk_offsets = from_binary(
            encoded.take(positions[dict_encoded.indices.to_numpy()]), TOKEN_ID_DTYPE
        )
        return ids, chunk_offsets[offsets]

    def _look_up(
        self, chunks: pa.Array, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of cache hits and their cache rows. Texts are compared to rule out hash collisions."""
        order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[order])
        in_bounds = positions < len(self._hashes)
        order = order[in_bounds]
        rows = self._rows[positions[in_bounds]]
        is_match = pc.equal(
            self._known["chunk"].take(rows), chunks.take(order)
        ).to_numpy(zero_copy_only=False)
        return order[is_match], rows[is_match]

    def _remember(self, fresh: pa.RecordBatch, hashes: np.ndarray) -> None:
        cacheable = np.flatnonzero(
            pc.utf8_length(fresh["chunk"]).to_numpy() <= _MAX_CACHED_LENGTH
        )
        cacheable = cacheable[np.argsort(hashes[cacheable])]
        positions = np.searchsorted(self._hashes, hashes[cacheable])
        self._hashes = np.insert(self._hashes, positions, hashes[cacheable])
        self._rows = np.insert(
            self._rows, positions, len(self._known) + np.arange(len(cacheable))
        )
        self._known = pa.concat_batches([self._known, fresh.take(cacheable)])
        self._reused = np.append(self._reused, np.zeros(len(cacheable), bool))
        if self._known.nbytes > _REMEMBERED_BYTES:
            self._make_room()

    def _make_room(self) -> None:
        """Evict entries, keeping only those reused since the last eviction, up to half the cache capacity."""
        sizes = (
            sum(pc.binary_length(column).to_numpy() for column in self._known.columns)
            + _OFFSET_BYTES
        )
        keep_mask = self._reused & (
            np.cumsum(sizes * self._reused) <= _REMEMBERED_BYTES // 2
        )
        new_rows = np.cumsum(keep_mask, dtype=np.int32) - 1
        index_mask = keep_mask[self._rows]
        self._hashes, self._rows = (
            self._hashes[index_mask],
            new_rows[self._rows[index_mask]],
        )
        self._known, self._reused = self._known.filter(keep_mask), np.zeros(
            len(self._rows), bool
        )


class TextEncoder:
    """Produces the same IDs as running `tokenizers` on whole texts, without special tokens, truncation or padding."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._cache = ChunkCache(self._encode_chunks)
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._splits_at_spaces = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and not any(
                " " in token.content or token.content[0].isalpha() or token.rstrip
                for token in added_tokens
            )
        )
        self._stops = set(_DELIMITER_BYTES) - set(
            "".join(token.content for token in added_tokens).encode()
        )
        self._word = _word_pattern()
        self._byte_symbols = _byte_symbols()

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token IDs and row offsets, appending `eos_id` to each text. Nulls count as empty."""
        data, text_offsets = from_binary(texts, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._splits_at_spaces:
            folded = data | 0x20
            is_visible = (data > 0x20) & (data < 0x7F)
            is_letter = (folded >= ord("a")) & (folded <= ord("z"))
            # The byte-level regex always starts a new match at a space after a visible character or before a letter,
            # at a delimiter after a letter, and at a letter after a single newline.
            is_boundary[1:-2] = (data[1:-1] == 0x20) & (is_visible[:-2] | is_letter[2:])
            is_letter_end = is_letter | _ends_accented_letter(data)
            for delimiter in self._stops:
                is_boundary[1:-1] |= is_letter_end[:-1] & (data[1:] == delimiter)
            if ord("\n") in self._stops:
                is_boundary[2:-1] |= (
                    is_visible[:-2] & (data[1:-1] == ord("\n")) & is_letter[2:]
                )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, offsets = self._cache.encode(
            to_binary(data, boundaries), np.searchsorted(boundaries, text_offsets)
        )
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """Encode chunks. Single words bypass pre-tokenization, which costs more than the model's merge step."""
        encoded = {}
        tokenize = self._tokenizer.model.tokenize
        if self._splits_at_spaces:
            for word in filter(self._word.fullmatch, chunks):
                tokens = tokenize(
                    word.encode().decode("latin-1").translate(self._byte_symbols)
                )
                encoded[word] = array("I", [token.id for token in tokens]).tobytes()
        remaining = [chunk for chunk in chunks if chunk not in encoded]
        for chunk, encoding in zip(
            remaining,
            self._tokenizer.encode_batch_fast(remaining, add_special_tokens=False),
        ):
            encoded[chunk] = array("I", encoding.ids).tobytes()
        return list(map(encoded.get, chunks))


def _ends_accented_letter(data: np.ndarray) -> np.ndarray:
    """Flag the last UTF-8 byte of characters U+00C0 to U+00FF, excluding the multiplication and division signs."""
    is_end = np.zeros(len(data), bool)
    is_end[1:] = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    return is_end


def _word_pattern() -> re.Pattern:
    """Build a regex for chunks ByteLevel never splits. Unicode versions differ, so only Unicode 3.2 letters match."""
    letters = "".join(
        c
        for c in map(chr, range(1 << 16))
        if c.isalpha() and ucd_3_2_0.category(c)[0] == "L"
    )
    return re.compile(f" ?[{letters}]+")


def _byte_symbols() -> str:
    """Map each byte to its byte-level vocabulary symbol: itself if printable, otherwise one from U+0100 upwards."""
    alphabet = set(ByteLevel.alphabet())
    substitutes = iter(sorted(symbol for symbol in alphabet if ord(symbol) > 0xFF))
    return "".join(
        byte if byte in alphabet else next(substitutes) for byte in map(chr, range(256))
    )


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """Return the worker's encoder, cached across tasks. Single-threaded by default, as Spark already uses all cores."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(definition)
