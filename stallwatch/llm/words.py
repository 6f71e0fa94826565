"""Vectorized tokenization and word hashing for Arrow string arrays, without a Python object per word.

A word is a run of ASCII letters, digits and non-ASCII characters other than common punctuation. Case is ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CHUNK_BYTES = 2**18

_SEPARATORS_TO_ZERO = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

# Odd constants with evenly mixed bits, from the SplitMix64 generator.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)


def chunk_bounds(values: pa.Array) -> Iterator[tuple[int, int]]:
    """Return row ranges that chunk a string or binary array to limit memory use. Values are never split."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64) + 32
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // _CHUNK_BYTES, prepend=-1)
    )
    return pairwise([*starts.tolist(), len(values)])


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def ranks_within_groups(counts: np.ndarray) -> np.ndarray:
    """Concatenate ``0, 1, ..., count - 1`` for each group size in ``counts``."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _STEP
    values ^= values >> np.uint64(32)
    return values * _SCRAMBLE


class CaseFoldedTexts:
    """Lowercased texts in one contiguous byte buffer, with non-word bytes set to zero.

    Each text is padded with one leading and three trailing zeros, so no four-byte window spans two texts.
    """

    def __init__(self, texts: pa.Array) -> None:
        padded = pc.binary_join_element_wise(
            " ", texts.cast(pa.string()).fill_null(""), "   ", ""
        )
        data, self.offsets = get_bytes_and_offsets(pc.utf8_lower(padded))
        self.data = np.frombuffer(
            bytearray(data).translate(_SEPARATORS_TO_ZERO) + bytes(8), np.uint8
        )
        # Zero the UTF-8 bytes of U+0080 to U+00BF, U+2000 to U+203F and U+3000 to U+303F: spaces, quotes and dashes.
        two_byte = np.flatnonzero(self.data == 0xC2)
        continuations = np.flatnonzero(self.data == 0x80)
        three_byte = continuations[(self.data[continuations - 1] | 1) == 0xE3]
        self.data[
            np.concatenate(
                [two_byte, two_byte + 1, three_byte - 1, three_byte, three_byte + 1]
            )
        ] = 0

    def windows(self, dtype: str) -> np.ndarray:
        """Return a sliding-window view with the little-endian integer at each byte offset."""
        return np.ndarray(len(self.data) - 8, dtype, self.data, strides=1)


class TokenizedTexts:
    """The words of a batch of texts, in order. Text ``i`` contains words ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, texts: pa.Array) -> None:
        folded = CaseFoldedTexts(texts)
        is_word_byte = folded.data != 0
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self._starts = boundaries[::2] + 1
        self._lengths = boundaries[1::2] - boundaries[::2]
        self._windows = folded.windows("<u8")
        self._heads = self._pieces(self._starts, self._lengths)
        self.offsets = np.searchsorted(self._starts, folded.offsets)

    def _pieces(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._windows[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in eight-byte blocks. The high bits are the best mixed."""
        hashes = _mix_hash(self._heads)
        long_words = np.flatnonzero(self._lengths > 8)
        extra_blocks = (self._lengths[long_words] - 1) >> 3
        word_indices = np.repeat(long_words, extra_blocks)
        block_offsets = 8 * ranks_within_groups(extra_blocks) + 8
        blocks = self._pieces(
            self._starts[word_indices] + block_offsets,
            self._lengths[word_indices] - block_offsets,
        )
        np.add.at(
            hashes,
            word_indices,
            _mix_hash(blocks + block_offsets.astype(np.uint64) * _SCRAMBLE),
        )
        return hashes

    def stem_hashes(self, stem_bytes: int) -> np.ndarray:
        """Hash the first ``stem_bytes`` bytes (at most 8) of each word, so that inflected forms share a hash."""
        return _mix_hash(~(self._heads & _LOW_BYTE_MASKS[stem_bytes]))
