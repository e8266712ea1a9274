"""Vectorised word splitting and 64-bit fingerprinting over the raw bytes of a batch of texts."""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import xxhash

from colscope.llm.common.batches import positions_within_runs

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
MIX_FIRST = 0xBF58476D1CE4E5B9
MIX_SECOND = 0x94D049BB133111EB

# Words longer than this many bytes are hashed individually instead of on the vectorised path.
LONG_WORD_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(MIX_FIRST)
    values = (values ^ (values >> 27)) * np.uint64(MIX_SECOND)
    return values ^ (values >> 31)


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a strided view whose i-th element is the little-endian uint64 at byte offset i."""
    return np.ndarray((max(len(data) - 7, 0),), "<u8", data, strides=(1,))


def rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every window of ``length`` consecutive items, indexed by start position."""
    return (
        mix64(_polynomial_hashes(hashes, length))
        if length <= len(hashes)
        else hashes[:0]
    )


def _polynomial_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    if length == 1:
        return hashes
    if length % 2:
        return (
            _polynomial_hashes(hashes, length - 1)[:-1] * np.uint64(GOLDEN)
            + hashes[length - 1 :]
        )
    half = length // 2
    half_hashes = _polynomial_hashes(hashes, half)
    return (
        half_hashes[:-half] * np.uint64(pow(GOLDEN, half, 2**64)) + half_hashes[half:]
    )


class WordBatch:
    """The words of a batch of texts, indexed consecutively. Text i spans words ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: Sequence[bytes]):
        self.data = b" ".join([b"", *texts, b" " * 8])
        byte_values = np.frombuffer(self.data, np.uint8)
        is_space = (byte_values == 32) | (byte_values - np.uint8(9) <= 4)
        word_boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self.bounds = np.searchsorted(
            self.starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
        )
        self.counts = np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit fingerprint of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        view = sliding_uint64_view(self.data)
        masks = np.array([256**size - 1 for size in range(9)], np.uint64)
        prefixes = view[self.starts] & masks[np.minimum(lengths, 8)]
        hashes = mix64(prefixes + lengths.astype(np.uint64) * np.uint64(GOLDEN))
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, LONG_WORD_BYTES, 8):
            chunk = (
                view[self.starts[pending] + offset]
                & masks[np.minimum(lengths[pending] - offset, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[lengths[pending] > offset + 8]
        hashes[pending] = np.array(
            [xxhash.xxh3_64_intdigest(self.span(i, i + 1)) for i in pending], np.uint64
        )
        return hashes

    def span(self, start: int, stop: int) -> bytes:
        """Return the text from word ``start`` to word ``stop`` (exclusive), preserving the original whitespace."""
        return self.data[self.starts[start] : self.ends[stop - 1]]

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and in-text word offset of every ``length``-word window that fits within one text."""
        counts = np.maximum(self.counts - length + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), positions_within_runs(counts)

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and fingerprint of every ``length``-word shingle, ordered by text.

        A shorter or empty text produces a single shingle containing all of its words.
        """
        text_indices, starts = self.windows(length)
        hashes = rolling_hashes(self.hashes, length)[self.bounds[text_indices] + starts]
        short_indices = np.flatnonzero(self.counts < length)
        short_hashes = np.array(
            [xxhash.xxh3_64_intdigest(self.hashes_of(i)) for i in short_indices],
            np.uint64,
        )
        insert_at = np.searchsorted(text_indices, short_indices)
        return np.insert(text_indices, insert_at, short_indices), np.insert(
            hashes, insert_at, short_hashes
        )

    def hashes_of(self, text_index: int) -> np.ndarray:
        """Return the word fingerprints of one text."""
        return self.hashes[self.bounds[text_index] : self.bounds[text_index + 1]]
