"""Vectorised NumPy hashing of words and sliding word windows over batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class RaggedArray(NamedTuple):
    """One variable-length list per text, stored as flattened values and list lengths."""

    values: np.ndarray
    counts: np.ndarray

    @property
    def bounds(self) -> np.ndarray:
        """The start offset of each list, followed by the end offset of the last."""
        return counts_to_offsets(self.counts)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in the flattened array, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function, a bijection on 64-bit integers that decorrelates similar inputs."""
    mixed = values + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS, strict=True):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padding the end of the data."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each span of ``data`` in eight-byte blocks. Spans must be non-empty."""
    block_counts = (lengths + 7) >> 3
    offsets = concat_ranges(np.zeros_like(block_counts), block_counts) << 3
    ends = np.minimum(np.repeat(lengths, block_counts), offsets + 8)
    unused_bits = ((offsets + 8 - ends) << 3).view(np.uint64)
    blocks = (
        sliding_uint64_view(data)[np.repeat(starts, block_counts) + offsets]
        << unused_bits
    )
    return np.add.reduceat(
        mix64(mix64(blocks) + ends.view(np.uint64)),
        counts_to_offsets(block_counts)[:-1],
    )


def hash_words(texts: list[bytes]) -> RaggedArray:
    """Hash each word, splitting on ASCII whitespace (space, and tab through carriage return)."""
    data = b" ".join([b"", *texts, b""])
    byte_values = np.frombuffer(data, np.uint8)
    in_word = (byte_values != 32) & ((byte_values < 9) | (byte_values > 13))
    starts, ends = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
    text_starts = counts_to_offsets(np.array([len(text) + 1 for text in texts]))
    return RaggedArray(
        hash_spans(data, starts, ends - starts),
        np.diff(np.searchsorted(starts, text_starts)),
    )


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` values."""
    num_windows = max(len(values) - width + 1, 0)
    hashes = np.full(num_windows, width, np.uint64)
    for offset in range(width):
        hashes *= GOLDEN_GAMMA
        hashes += values[offset : offset + num_windows]
    return mix64(hashes)


def hash_windows_per_text(sequences: RaggedArray, width: int) -> RaggedArray:
    """Hash each sliding window of ``width`` values without crossing text boundaries."""
    counts = np.maximum(sequences.counts - width + 1, 0)
    return RaggedArray(
        hash_windows(sequences.values, width)[
            concat_ranges(sequences.bounds[:-1], counts)
        ],
        counts,
    )
