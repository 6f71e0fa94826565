"""Vectorized word counting and shingle hashing for Arrow text batches, avoiding a Python object per word or shingle.

A word is a run of bytes other than ASCII whitespace. Only the letters A to Z are lowercased.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from stallwatch.llm.words import get_bytes_and_offsets, ranks_within_groups

_SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes(
    _SPACE if bytes([byte]).isspace() else byte for byte in range(256)
).lower()

# The XXH64 primes, and the minimum input length at which XXH64 processes stripes.
_P1 = np.uint64(0x9E3779B185EBCA87)
_P2 = np.uint64(0xC2B2AE3D27D4EB4F)
_P3 = np.uint64(0x165667B19E3779F9)
_P4 = np.uint64(0x85EBCA77C2B2AE63)
_P5 = np.uint64(0x27D4EB2F165667C5)
_STRIPE_BYTES = 32


class SpaceDelimitedWords:
    """The words of non-null binary texts, each followed by a single space. Text ``i`` has ``counts[i]`` words."""

    def __init__(self, texts: pa.Array) -> None:
        data, offsets = get_bytes_and_offsets(
            pc.binary_join_element_wise(texts.cast(pa.binary()), b" ", b"")
        )
        data = np.frombuffer(bytearray(data).translate(_NORMALIZATION_TABLE), np.uint8)
        is_extra_space = data == _SPACE
        is_extra_space[1:] &= data[:-1] == _SPACE
        self._data = data[~is_extra_space]
        self._bounds = np.append(0, np.flatnonzero(self._data == _SPACE) + 1)
        self._firsts = np.searchsorted(
            self._bounds,
            offsets - np.searchsorted(np.flatnonzero(is_extra_space), offsets),
        )
        self.counts = np.diff(self._firsts)

    def shingle_hashes(self, width: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the XXH64 hash of every ``width``-word shingle and the number of shingles per text.

        A text with at least one word but fewer than ``width`` produces a single shingle.
        """
        shingle_counts = np.maximum(self.counts - width + 1, self.counts > 0)
        first_word_idx = np.repeat(
            self._firsts[:-1], shingle_counts
        ) + ranks_within_groups(shingle_counts)
        starts = self._bounds.take(first_word_idx)
        ends = (
            self._bounds.take(
                first_word_idx
                + np.repeat(np.minimum(self.counts, width), shingle_counts)
            )
            - 1
        )
        return _xxh64(self._data.tobytes(), starts, ends - starts, seed), shingle_counts


def _rotate_multiply(values: np.ndarray, shift: int, prime: np.uint64) -> np.ndarray:
    return (values << shift | values >> (64 - shift)) * prime


def _xxh64(
    data: bytes, starts: np.ndarray, lengths: np.ndarray, seed: int
) -> np.ndarray:
    """Hash slices of ``data`` with XXH64, vectorized for slices shorter than a stripe (nearly all shingles)."""
    lanes = np.ndarray(
        len(data), f"V{_STRIPE_BYTES}", data + bytes(_STRIPE_BYTES), strides=1
    )[starts].view("<u8")
    short_lengths = np.minimum(lengths, _STRIPE_BYTES).astype(np.uint8) % _STRIPE_BYTES
    hashes = lengths.astype(np.uint64) + (_P5 + seed)
    for lane in range(3):
        rows = np.flatnonzero(short_lengths >= 8 * lane + 8)
        hashes[rows] = (
            _rotate_multiply(
                hashes[rows] ^ _rotate_multiply(lanes[4 * rows + lane] * _P2, 31, _P1),
                27,
                _P1,
            )
            + _P4
        )
    tails = lanes[np.arange(0, len(lanes), 4) + (short_lengths >> 3)]
    rows = np.flatnonzero(short_lengths & 4 != 0)
    hashes[rows] = (
        _rotate_multiply(hashes[rows] ^ (tails[rows] & 0xFFFFFFFF) * _P1, 23, _P2) + _P3
    )
    tails >>= 8 * (short_lengths & 4)
    for byte in range(3):
        rows = np.flatnonzero(short_lengths & 3 > byte)
        hashes[rows] = _rotate_multiply(
            hashes[rows] ^ (tails[rows] >> 8 * byte & 0xFF) * _P5, 11, _P1
        )
    hashes = (hashes ^ hashes >> 33) * _P2
    hashes = (hashes ^ hashes >> 29) * _P3
    hashes ^= hashes >> 32

    rows = np.flatnonzero(lengths >= _STRIPE_BYTES)
    slices = zip(starts[rows].tolist(), (starts[rows] + lengths[rows]).tolist())
    hashes[rows] = np.fromiter(
        (xxhash.xxh64_intdigest(data[start:end], seed) for start, end in slices),
        np.uint64,
    )
    return hashes
