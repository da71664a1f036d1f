"""Vectorised word splitting and 64-bit fingerprinting of words and word windows."""

import numpy as np
import pyarrow as pa
import xxhash

from viewmill.llm.tasks import from_binary

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, _MIX_ONE, _MIX_TWO = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_ONE
    values ^= values >> np.uint64(27)
    values *= _MIX_TWO
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix64(first * GOLDEN + second)


class Words:
    """Whitespace-delimited words of a text column, indexed consecutively across rows. Null texts have no words.

    Word `i` is `data[starts[i]:ends[i]]`, and row `r` has the words from `offsets[r]` up to `offsets[r + 1]`.
    """

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, fold_ascii_case: bool = False
    ) -> None:
        data, self.byte_offsets = from_binary(texts, np.uint8)
        if fold_ascii_case:
            data = data | (
                ((data >= ord("A")) & (data <= ord("Z"))).view(np.uint8) << 5
            )
        self.data = data
        in_word = np.zeros(len(data) + 2, bool)
        in_word[1:-1] = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[self.byte_offsets] = True
        self.starts = np.flatnonzero(is_boundary & in_word[1:])
        self.ends = np.flatnonzero(is_boundary & in_word[:-1])
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def remaining(self) -> np.ndarray:
        """Return, for each word, the number of words left in its text, including itself."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self))

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Hashing is vectorised across words, eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        sizes = self.ends - self.starts
        hashes = combine_hashes(
            sizes.view(np.uint64),
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)],
        )
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            chunk = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(sizes[pending] - offset, 8)]
            )
            hashes[pending] = combine_hashes(hashes[pending], chunk)
            pending = pending[sizes[pending] > offset + 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes


def shift_left(values: np.ndarray, shift: int) -> np.ndarray:
    """Shift `values` left by `shift` positions, padding the end with zeros."""
    return np.concatenate(
        [values[shift:], np.zeros(min(shift, len(values)), values.dtype)]
    )
