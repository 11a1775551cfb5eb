"""Content-defined suffix sampling with minimizers, so that every long repeated substring contains an anchor."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillroll.llm.hashing import (
    counts_to_offsets,
    sliding_uint64_view,
    concat_ranges,
    mix64,
)

# Per anchor: its phrase fingerprint (rank), the number of phrases needed to reach the threshold (depth),
# the offset of its first window (start) and the number of windows assigned to it (windows).
ANCHORS_TYPE = "array<struct<rank: long, depth: int, start: int, windows: int>>"

_POSITION_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class Anchoring:
    """Selects anchors for detecting repeated windows, which are substrings of ``length`` bytes.

    Among any ``choices`` consecutive positions, the anchor (minimizer) is the one whose next ``gram`` bytes have the
    lowest hash. A phrase spans from one anchor to the next. Each window is assigned to the minimizer of its leading
    positions. Identical windows have their anchor at the same offset, followed by identical phrases for at least
    ``threshold`` bytes.
    """

    length: int

    @property
    def gram(self) -> int:
        return min(max(self.length // 4, 1), 8)

    @property
    def choices(self) -> int:
        return max(self.length // 3, 1)

    @property
    def threshold(self) -> int:
        return self.length - self.gram - 2 * self.choices + 2

    def anchors(self, texts: list[bytes]) -> pa.ListArray:
        """Return all but the last anchor of each text. Every text must be at least one window long."""
        text_offsets = counts_to_offsets(np.array([len(text) for text in texts]))
        gram_hashes = mix64(
            sliding_uint64_view(b"".join(texts)) << np.uint64(64 - 8 * self.gram)
        )
        window_starts = concat_ranges(
            text_offsets[:-1], np.diff(text_offsets) - self.gram - self.choices + 2
        )
        minimizers = self._lowest(gram_hashes)[window_starts]
        run_starts = np.flatnonzero(np.diff(minimizers, prepend=-1))
        positions = minimizers[run_starts]
        starts = window_starts[run_starts]

        text_ids = np.searchsorted(text_offsets, positions, "right") - 1
        anchor_offsets = np.searchsorted(positions, text_offsets)
        end_indices = np.minimum(
            np.searchsorted(positions, positions + self.threshold),
            anchor_offsets[text_ids + 1] - 1,
        )
        depths = end_indices - np.arange(len(positions))
        window_counts = np.clip(
            text_offsets[text_ids + 1] - self.length + 1 - starts,
            0,
            np.diff(run_starts, append=len(minimizers)),
        )
        fields = {
            "rank": np.add.reduceat(gram_hashes, positions).view(np.int64),
            "depth": depths.astype(np.int32),
            "start": (starts - text_offsets[text_ids]).astype(np.int32),
            "windows": window_counts.astype(np.int32),
        }
        phrases = pa.StructArray.from_arrays(
            [values[depths > 0] for values in fields.values()], list(fields)
        )
        return pa.ListArray.from_arrays(
            (anchor_offsets - np.arange(len(text_offsets))).astype(np.int32), phrases
        )

    def _lowest(self, gram_hashes: np.ndarray) -> np.ndarray:
        """Return the sliding argmin over ``choices`` consecutive hashes, breaking ties by earliest position."""
        minima = (gram_hashes & ~_POSITION_MASK) | np.arange(
            len(gram_hashes), dtype=np.uint64
        )
        span = 1
        while span < self.choices:
            step = min(span, self.choices - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span += step
        return (minima & _POSITION_MASK).view(np.int64)
