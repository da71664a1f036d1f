"""Speculative byte-pair encoding with verification, for vocabularies with an end-of-word suffix.

A token sequence is a word's BPE encoding if and only if each adjacent pair is the encoding of its own text
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Greedy longest match proposes candidate tokens,
all adjacent pairs in a batch are verified at once, and only words with an invalid pair fall back to exact merging.
The tokenizers library is used only for normalisation and pre-tokenization, to match its Unicode handling; its BPE
model is not used.
"""

import heapq
import json
import re
from array import array
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length
from pyspark.sql.types import BinaryType, StringType, StructField
from tokenizers import Tokenizer

from viewmill.llm.tasks import from_binary, map_column, sizes_to_offsets, to_binary
from viewmill.llm.tokens import TOKEN_ID_DTYPE, ChunkCache, broadcast_tokenizer
from viewmill.llm.words import Words

_NO_MERGE_RANK = np.iinfo(np.int64).max
_EMPTY_MODEL = {"type": "BPE", "vocab": {}, "merges": []}

# Smaller than other operators' slices: the output is larger than the input text, and a task that chains encoding
# and decoding runs two workers.
_SLICE_BYTES = 1 << 20


def encode_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Replace `text` with `ids` (token IDs packed as little-endian 32-bit integers) and `n_tokens`.

    Null text produces no tokens. Rows are encoded independently. Other columns are preserved, but existing `ids`
    and `n_tokens` columns are overwritten.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    df = docs.withColumn("text", col("text").cast("string"))
    ids_field = StructField("ids", BinaryType())
    encoded = map_column(
        df,
        "text",
        ids_field,
        lambda texts: codec(definition.value).encode(texts),
        slice_bytes=_SLICE_BYTES,
    )
    return encoded.withColumn(
        "n_tokens", (octet_length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long")
    )


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add or replace `decoded` with the space-joined tokens of `ids`, the default for tokenizers without a decoder.

    Special tokens are kept, out-of-vocabulary IDs are skipped, and null decodes to an empty string.
    """
    definition = broadcast_tokenizer(encoded.sparkSession, tokenizer_path)
    decoded_field = StructField("decoded", StringType())
    return map_column(
        encoded,
        "ids",
        decoded_field,
        lambda ids: codec(definition.value).decode(ids),
        keep=True,
        slice_bytes=_SLICE_BYTES,
    )


class MergeTable:
    """A BPE model stored as arrays indexed by token ID: merge rank (-1 for base tokens), left child and right child."""

    def __init__(
        self, vocabulary: dict[str, int], merges: list[list[str]], word_suffix: str
    ) -> None:
        self._vocabulary = vocabulary
        self._word_end = word_suffix
        self._size = max(vocabulary.values()) + 1
        rules = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in merges
        ]
        self._rules = {
            (left, right): (rank, merged)
            for rank, (left, right, merged) in enumerate(rules)
        }
        left, right, merged = np.array(rules, np.int64).reshape(-1, 3).T
        ranks = np.arange(len(rules))
        self._rank, self._left, self._right = np.full((3, self._size), -1)
        self._rank[merged], self._left[merged], self._right[merged] = ranks, left, right
        if (
            len(set(merged)) < len(merged)
            or (np.maximum(self._rank[left], self._rank[right]) >= ranks).any()
        ):
            raise ValueError(
                "each token must come from one merge, listed after those of its parts"
            )
        keys = left * self._size + right
        self._pair_keys = np.append(np.sort(keys), _NO_MERGE_RANK)
        self._pair_ranks = np.append(np.argsort(keys), _NO_MERGE_RANK)

        # A token that isn't the encoding of its own text is unreachable, so exclude it from the candidates.
        is_reachable = np.ones(self._size, bool)
        for (left_id, right_id, token), is_compatible in zip(
            rules, self.compatible(left, right, ranks)
        ):
            is_reachable[token] = (
                is_compatible and is_reachable[left_id] and is_reachable[right_id]
            )
        reachable_vocab = {
            text: token for text, token in vocabulary.items() if is_reachable[token]
        }
        self._inner = {
            text: token
            for text, token in reachable_vocab.items()
            if not text.endswith(word_suffix)
        }
        self._final = {
            text.removesuffix(word_suffix): token
            for text, token in reachable_vocab.items()
            if text.endswith(word_suffix)
        }
        self._longest = max(map(len, reachable_vocab))

    def encode(self, words: list[str]) -> list[list[int]]:
        """Encode each word as a list of token IDs."""
        candidates = [self.propose(word) for word in words]
        tokens = np.fromiter(chain.from_iterable(candidates), np.int64)
        word_indices = np.repeat(
            np.arange(len(words)), np.fromiter(map(len, candidates), np.int64)
        )
        pair_starts = np.flatnonzero(word_indices[1:] == word_indices[:-1])
        is_compatible = self.compatible(
            tokens[pair_starts],
            tokens[pair_starts + 1],
            np.full(len(pair_starts), _NO_MERGE_RANK),
        )
        for failed_idx in np.unique(word_indices[pair_starts[~is_compatible]]).tolist():
            candidates[failed_idx] = self.merge(words[failed_idx])
        return candidates

    def propose(self, word: str) -> list[int]:
        """Generate candidate tokens by greedy longest match."""
        tokens = []
        start = 0
        word_len = len(word)
        inner_vocab = self._inner
        while word_len - start > self._longest or word[start:] not in self._final:
            end = min(word_len - 1, start + self._longest)
            while end > start + 1 and word[start:end] not in inner_vocab:
                end -= 1
            tokens.append(inner_vocab[word[start:end]])
            start = end
        return [*tokens, self._final[word[start:]]]

    def compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Check, for each token pair, that no merge ranked below `rank_limit` crosses the token boundary.

        Merges on both sides are undone in reverse order. A pair is incompatible if the two subtokens at the
        boundary would have merged before the merge just undone. Rank ties go to the leftmost merge.
        """
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        while len(pending):
            keys = left * self._size + right
            indices = np.searchsorted(self._pair_keys, keys)
            crosses_boundary = (self._pair_keys[indices] == keys) & (
                self._pair_ranks[indices] < rank_limit
            )
            is_compatible[pending[crosses_boundary]] = False
            unresolved = ~crosses_boundary & (
                np.maximum(self._rank[left], self._rank[right]) >= 0
            )
            pending = pending[unresolved]
            left = left[unresolved]
            right = right[unresolved]
            undo_left = self._rank[left] > self._rank[right]
            rank_limit = np.where(undo_left, self._rank[left], self._rank[right] + 1)
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
        return is_compatible

    def merge(self, word: str) -> list[int]:
        """Encode a word by exact BPE merging. A heap over a linked list avoids quadratic time on very long words."""
        rules = self._rules
        tokens = [
            *map(self._vocabulary.__getitem__, (*word[:-1], word[-1] + self._word_end)),
            None,
        ]
        next_pos = list(range(1, len(tokens) + 1))
        prev_pos = list(range(-1, len(tokens)))
        heap = [
            (rule, pos)
            for pos, rule in enumerate(map(rules.get, zip(tokens, tokens[1:])))
            if rule
        ]
        heapq.heapify(heap)
        while heap:
            rule, pos = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if rules.get((tokens[pos], tokens[right_pos])) is not rule:
                continue
            tokens[pos], tokens[right_pos] = rule[1], None
            next_pos[pos] = successor = next_pos[right_pos]
            prev_pos[successor] = pos
            for i, j in ((prev_pos[pos], pos), (pos, successor)):
                if rule := rules.get((tokens[i], tokens[j])):
                    heapq.heappush(heap, (rule, i))
        return [token for token in tokens if token is not None]


class BpeCodec:
    """Encodes and decodes Arrow columns with a tokenizer that drops whitespace and uses an end-of-word suffix."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        model = config["model"]
        if (
            not model.get("end_of_word_suffix")
            or config["decoder"]
            or not config["normalizer"]
        ):
            raise ValueError(
                "the tokenizer must be BPE with a word-end suffix, a normalizer and no decoder"
            )
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self.merges = MergeTable(model["vocab"], merges, model["end_of_word_suffix"])
        tokenizer = Tokenizer.from_str(
            json.dumps(config | {"model": _EMPTY_MODEL, "added_tokens": []})
        )
        self._normalise = tokenizer.normalizer.normalize_str
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        special_pattern = "|".join(
            map(re.escape, sorted(self._special, key=len, reverse=True))
        )
        self._around_special = re.compile(f"({special_pattern or '(?!)'})").split
        id_to_text = {
            token: text for text, token in (model["vocab"] | self._special).items()
        }
        self._texts = pa.array([id_to_text[token] for token in range(len(id_to_text))])
        self._chunk_cache, self._word_cache = ChunkCache(
            self._encode_chunks
        ), ChunkCache(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token IDs."""
        words = Words(texts)
        words_and_gaps = to_binary(
            words.data, np.append(0, np.column_stack([words.starts, words.ends]))
        )
        chunks = words_and_gaps.take(np.arange(1, 2 * len(words), 2))
        return to_binary(*self._chunk_cache.encode(chunks, words.offsets))

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each row of packed token IDs to text."""
        ids, offsets = from_binary(packed_ids, TOKEN_ID_DTYPE)
        oov_indices = np.flatnonzero(ids >= len(self._texts))
        ids = np.delete(ids, oov_indices)
        offsets = offsets - np.searchsorted(oov_indices, offsets)
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._texts.take(ids)), " "
        )

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """Encode chunks through the word cache, since chunks that differ only in case or punctuation share words."""
        words_per_chunk = [self._words(chunk) for chunk in chunks]
        words = pa.array(chain.from_iterable(words_per_chunk), pa.string())
        return to_binary(
            *self._word_cache.encode(
                words, sizes_to_offsets([len(chunk) for chunk in words_per_chunk])
            )
        ).to_pylist()

    def _encode_words(self, words: list[str]) -> list[bytes]:
        bpe_ids = iter(
            self.merges.encode([word for word in words if word not in self._special])
        )
        tokens = (
            [self._special[word]] if word in self._special else next(bpe_ids)
            for word in words
        )
        return [array("I", ids).tobytes() for ids in tokens]

    def _words(self, chunk: str) -> list[str]:
        """Normalise and pre-tokenize a chunk into words, leaving special tokens intact."""
        words = []
        for part in self._around_special(chunk):
            if part in self._special:
                words.append(part)
            else:
                words += [word for word, _ in self._split(self._normalise(part))]
        return words


@lru_cache(maxsize=1)
def codec(definition: str) -> BpeCodec:
    """Return the codec for a tokenizer definition, cached per worker across tasks."""
    return BpeCodec(definition)
