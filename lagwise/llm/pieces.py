"""Split texts into short overlapping pieces so that identical windows always fall in pieces with the same key.

A window's key is its minimizer, the minimum hash of its fixed-length substrings, so it depends only on the
window's bytes. Adjacent windows usually share a minimizer, and each run of such windows forms a piece.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from lagwise.llm.arrays import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    unpack,
)

MAX_WINDOWS = 23
MIN_WINDOW = 8
_CHUNK_BYTES = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Pieces:
    """Pieces of the concatenated row bytes in ``data``. Piece ``i`` has ``counts[i]`` windows from ``starts[i]``."""

    data: np.ndarray
    window: int
    starts: np.ndarray
    counts: np.ndarray
    keys: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, texts: pa.ChunkedArray, window: int) -> Pieces:
        """Split ``texts`` into pieces so that every window belongs to exactly one piece."""
        data, offsets = unpack(texts)
        n_substrings = min(MAX_WINDOWS, window - MIN_WINDOW + 1)
        run_starts, keys = _compute_minimizers(data, window, n_substrings)
        start_limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
        boundaries = np.zeros(len(data) + 1, bool)
        boundaries[run_starts] = boundaries[offsets] = boundaries[start_limits] = True
        boundaries = np.flatnonzero(boundaries)
        rows = np.repeat(
            np.arange(len(start_limits)), np.diff(np.searchsorted(boundaries, offsets))
        )
        in_bounds = boundaries[:-1] < start_limits[rows]
        starts = boundaries[:-1][in_bounds]
        keys = mix64(keys[np.searchsorted(run_starts, starts, "right") - 1])
        return cls(
            data, window, starts, np.diff(boundaries)[in_bounds], keys, rows[in_bounds]
        )._cut_to(MAX_WINDOWS)

    def take(self, selection: np.ndarray) -> Pieces:
        fields = (
            field[selection]
            for field in (self.starts, self.counts, self.keys, self.rows)
        )
        return Pieces(self.data, self.window, *fields)

    def split(self, mask: np.ndarray) -> Pieces:
        """Split the pieces selected by ``mask`` into single-window pieces, keyed by a hash of the full window."""
        pieces = self._cut_to(np.where(mask, 1, MAX_WINDOWS))
        is_split = np.repeat(mask, np.where(mask, self.counts, 1))
        starts = pieces.starts[is_split]
        words = _sliding_uint64(self.data)
        keys = np.uint64(0)
        for offset in [*range(0, self.window - 8, 8), self.window - 8]:
            keys = mix64(keys + words[starts + offset])
        pieces.keys[is_split] = keys
        return pieces

    def strings(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated bytes of all pieces with per-piece offsets."""
        lengths = self.counts + self.window - 1
        max_length = MAX_WINDOWS + self.window - 1
        padded = sliding_window_view(np.pad(self.data, (0, max_length)), max_length)
        return padded[self.starts][
            np.arange(max_length) < lengths[:, None]
        ], lengths_to_offsets(lengths)

    def _cut_to(self, max_windows: np.ndarray | int) -> Pieces:
        max_windows = np.broadcast_to(max_windows, self.counts.shape)
        n_parts = -(-self.counts // max_windows)
        source_indices = np.repeat(np.arange(len(n_parts)), n_parts)
        window_offsets = (
            concat_ranges(np.zeros_like(n_parts), n_parts) * max_windows[source_indices]
        )
        counts = np.minimum(
            self.counts[source_indices] - window_offsets, max_windows[source_indices]
        )
        return replace(
            self.take(source_indices),
            starts=self.starts[source_indices] + window_offsets,
            counts=counts,
        )


def _sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return a view of each overlapping 8-byte window as a little-endian uint64."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=1)


def _compute_minimizers(
    data: np.ndarray, window: int, n_substrings: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and value of each minimizer run. Data is processed in chunks for cache locality."""
    positions = [np.zeros(0, np.int64)]
    minimizers = [np.zeros(0, np.uint64)]
    for start in range(0, len(data) - window + 1, _CHUNK_BYTES):
        hashes = mix64(
            _sliding_uint64(data[start : start + _CHUNK_BYTES + window - 1]).copy()
        )
        width = 8
        while step := min(width, window - n_substrings + 1 - width):
            hashes = (
                hashes[:-step] * (_HASH_MULTIPLIER + np.uint64(2 * width))
                + hashes[step:]
            )
            width = width + step
        width = 1
        while step := min(width, n_substrings - width):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            width = width + step
        run_starts = np.flatnonzero(run_start_mask(hashes))
        positions.append(start + run_starts)
        minimizers.append(hashes[run_starts])
    positions = np.concatenate(positions)
    minimizers = np.concatenate(minimizers)
    is_run_start = run_start_mask(minimizers)
    return positions[is_run_start], minimizers[is_run_start]
