"""Sketches of word shingle sets: SuperMinHash LSH bands to find candidate pairs, and parity bitmaps to prune them.

SuperMinHash is from Ertl, "SuperMinHash - A New Minwise Hashing Algorithm for Jaccard Similarity Estimation" (2017).
The parity bound is from Sandes, Teodoro and Melo, "Bitmap Filter: Speeding up Exact Set Similarity Joins" (2017).
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillroll.llm.hashing import (
    GOLDEN_GAMMA,
    RaggedArray,
    counts_to_offsets,
    hash_windows,
    hash_words,
    concat_ranges,
    mix64,
)
from tillroll.settings import SettingError

SKETCH_TYPE = "struct<size: long, buckets: array<long>, parity: binary>"

# Prime, so that every stride covers all slots and any two slots get a uniformly distributed pair of ranks.
SIGNATURE_LENGTH = 193

_FRACTION_BITS = 48
_UNSET = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """When two texts are near duplicates: their sets of ``shingle_words`` words have this Jaccard ``threshold``.

    Words lie between ASCII white space, with A-Z lowered. A text with fewer words has them all as its one shingle.
    Bands are as long as they can be while a pair at the threshold shares none with a chance of ``max_miss_rate``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    max_miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise SettingError(
                "shingle_words must be at least 1, and threshold above 0 and at most 1"
            )
        if self.miss_rate(1) > self.max_miss_rate:
            raise SettingError(
                f"A threshold of {self.threshold} is too low for a miss rate of {self.max_miss_rate}"
            )

    def miss_rate(self, band_length: int) -> float:
        return (1 - self.threshold**band_length) ** (SIGNATURE_LENGTH // band_length)

    @property
    def band_length(self) -> int:
        return max(
            length
            for length in range(1, SIGNATURE_LENGTH + 1)
            if self.miss_rate(length) <= self.max_miss_rate
        )

    def sketches(self, texts: list[bytes]) -> pa.StructArray:
        """Return each text's distinct shingle count, LSH bucket per band, and parity bitmap."""
        shingle_sets = self.hashed_sets(texts)
        band_length = self.band_length
        bands = compute_signatures(shingle_sets)[
            :, : SIGNATURE_LENGTH // band_length * band_length
        ]
        buckets = (
            mix64(mix64(bands) + np.arange(bands.shape[1], dtype=np.uint64))
            .reshape(-1, band_length)
            .sum(axis=1)
        )
        bucket_lists = RaggedArray(
            buckets.view(np.int64), np.full(len(texts), SIGNATURE_LENGTH // band_length)
        ).to_arrow()
        return pa.StructArray.from_arrays(
            [shingle_sets.counts, bucket_lists, _compute_parity_sketches(shingle_sets)],
            ["size", "buckets", "parity"],
        )

    def hashed_sets(self, texts: list[bytes]) -> RaggedArray:
        """Return the hashes of each text's distinct shingles."""
        words = hash_words([text.lower() for text in texts])
        width = self.shingle_words
        offsets = counts_to_offsets(np.maximum(words.counts, width))
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], words.counts)] = words.values
        counts = np.where(words.counts > 0, np.diff(offsets) - width + 1, 0)
        shingles = RaggedArray(
            hash_windows(padded, width)[concat_ranges(offsets[:-1], counts)], counts
        )
        for start, end in pairwise(shingles.bounds):
            shingles.values[start:end].sort()
        is_first = np.ones(len(shingles.values), bool)
        is_first[1:] = (np.diff(shingles.values) != 0) | (np.diff(shingles.owners) != 0)
        return RaggedArray(
            shingles.values[is_first],
            np.diff(counts_to_offsets(is_first)[shingles.bounds]),
        )

    def links(self, left: bytes, right: bytes) -> bool:
        """Whether two texts with words are near duplicates, by their full sets of shingles."""
        left_shingles = self._shingles(left)
        right_shingles = self._shingles(right)
        overlap = len(left_shingles & right_shingles)
        return overlap >= Fraction(str(self.threshold)) * (
            len(left_shingles) + len(right_shingles) - overlap
        )

    def least_distances(self, sizes: np.ndarray, bitmaps: list[bytes]) -> np.ndarray:
        """Return lower bounds on the pairwise Dice distances of sets sorted by ascending size.

        Each differing parity bit implies an element in the symmetric difference. Pairs that cannot meet the
        similarity threshold get a distance of infinity.
        """
        distances = np.full((len(sizes), len(sizes)), np.inf)
        ends = np.searchsorted(sizes, sizes / self.threshold + 1)
        widths = [len(bitmap) // 8 for bitmap in bitmaps]
        for start, stop in pairwise(
            [0, *(np.flatnonzero(np.diff(widths)) + 1), len(sizes)]
        ):
            folded = np.array(
                [
                    _folded(bitmap, widths[start])
                    for bitmap in bitmaps[start : ends[stop - 1]]
                ]
            )
            for row, end in enumerate(ends[start:stop], start):
                hamming_distances = np.bitwise_count(
                    folded[row + 1 - start : end - start] ^ folded[row - start]
                ).sum(axis=1)
                distances[row, row + 1 : end] = hamming_distances / (
                    sizes[row] + sizes[row + 1 : end]
                )
        distances[distances > (1 - self.threshold) / (1 + self.threshold) + 1e-9] = (
            np.inf
        )
        return np.minimum(distances, distances.T)

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*(words[offset:] for offset in range(self.shingle_words)), strict=False)
        ) or {tuple(words)}


def compute_signatures(shingle_sets: RaggedArray) -> np.ndarray:
    """Return one signature per set. Two signatures match in a slot with probability equal to the Jaccard similarity.

    Each element has its own random permutation of the slots. Its candidate value for the slot of rank j is j plus a
    random fraction, and each slot keeps the minimum. Because an element uses each rank once, it supplies fewer
    minima than it could with independent hashes, which reduces variance. Processing of a set stops early once all
    its slots are filled, since later ranks cannot produce a smaller value.
    """
    n_slots = SIGNATURE_LENGTH
    signatures = np.full((len(shingle_sets.counts), n_slots), _UNSET)
    hashes = shingle_sets.values
    set_indices = shingle_sets.owners
    next_rank = 0
    while len(hashes):
        ranks = np.arange(
            next_rank, min(max(2 * next_rank, 1), n_slots), dtype=np.uint64
        )[:, None]
        first_slots = (hashes >> 32) * n_slots >> 32
        strides = ((hashes & 0xFFFFFFFF) * (n_slots - 1) >> 32) + 1
        slot_indices = ((first_slots + ranks * strides) % n_slots).view(np.int64)
        candidates = (
            ranks << _FRACTION_BITS
            | mix64(hashes + ranks * GOLDEN_GAMMA) >> 64 - _FRACTION_BITS
        )
        np.minimum.at(
            signatures.ravel(),
            (set_indices * n_slots + slot_indices).ravel(),
            candidates.ravel(),
        )
        is_incomplete = (signatures == _UNSET).any(axis=1)[set_indices]
        hashes = hashes[is_incomplete]
        set_indices = set_indices[is_incomplete]
        next_rank = next_rank + len(ranks)
    return signatures


def _compute_parity_sketches(shingle_sets: RaggedArray) -> pa.Array:
    """Hash each set into a bitmap of two to four bits per element, setting bits that are hit an odd number of times."""
    bit_counts = np.array(
        [max(1 << (2 * int(size)).bit_length(), 256) for size in shingle_sets.counts],
        np.int64,
    )
    offsets = counts_to_offsets(bit_counts)
    set_indices = shingle_sets.owners
    bit_indices = offsets[set_indices] + (
        shingle_sets.values.view(np.int64) & (bit_counts[set_indices] - 1)
    )
    packed = np.packbits(
        np.bincount(bit_indices, minlength=offsets[-1]).astype(np.uint8) & 1
    ).tobytes()
    return pa.array(
        [packed[start:end] for start, end in pairwise(offsets // 8)], pa.binary()
    )


def _folded(bitmap: bytes, width: int) -> np.ndarray:
    """XOR-fold a parity bitmap to ``width`` 64-bit words, giving the same set's bitmap at that power-of-two size."""
    return np.bitwise_xor.reduce(np.frombuffer(bitmap, np.uint64).reshape(-1, width))
