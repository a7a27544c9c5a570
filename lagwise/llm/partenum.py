"""PartEnum signatures of shingle sets (Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins", 2006).

Sets with Jaccard similarity t have a Hamming distance of at most k = (1 - t) / t times the smaller set's
size. Sets are bucketed into size bands, and each pair is compared in the smaller set's band. Within a band,
the shingle domain is partitioned into more than k / 2 groups of three cells. A set gets one signature per
two-cell subset of each group: the hash of its shingles in those cells. Changing all signatures of a group
takes two differences, so similar sets always share a signature.

Prefix filtering also applies: under any global ordering, a set needs only the shortest prefix of its
signatures that k differences cannot change entirely. Signatures are ordered rarest first, so frequent ones
from empty cells or boilerplate sort last and are rarely used.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lagwise.llm.arrays import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    run_start_mask,
    scale_hashes_to_range,
)
from lagwise.llm.words import NON_WHITESPACE, rolling_hashes, word_hashes

_CELLS_PER_GROUP = 3
_SPARE_GROUPS = 3


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity settings: ``words`` is the shingle size and ``percent`` is the minimum Jaccard similarity."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be positive, and percent from 1 to 100")

    def shingle_sets(self, texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes as a flat array with per-text offsets."""
        tokens, offsets = word_hashes(pc.ascii_lower(texts), NON_WHITESPACE)
        n_words = np.diff(offsets)
        padding = self.words - 1
        padded = np.insert(tokens, np.repeat(offsets[1:], padding), 0)
        counts = np.maximum(n_words - padding, n_words > 0)
        starts = concat_ranges(offsets[:-1] + padding * np.arange(len(counts)), counts)
        shingles = mix64(rolling_hashes(padded, self.words)[starts])
        shingle_offsets = lengths_to_offsets(counts)
        for text_shingles in np.split(shingles, shingle_offsets[1:-1]):
            text_shingles.sort()
        distinct_mask = run_start_mask(shingles)
        distinct_mask[shingle_offsets[:-1][counts > 0]] = True
        return (
            shingles[distinct_mask],
            lengths_to_offsets(distinct_mask)[shingle_offsets],
        )

    def holds(
        self, overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def band_limits(self) -> np.ndarray:
        """Return the maximum set size of each band. Similar sets fall in the same or adjacent bands."""
        limits = [0, 2]
        while limits[-1] < 1 << 32:
            limits.append(max(2 * limits[-1], 100 * limits[-1] // self.percent))
        return np.array(limits)


@dataclass(frozen=True)
class Signatures:
    """Signatures for a batch of sets, with one entry per (set, band) pair.

    Entry ``e`` spans groups ``groups[e]:groups[e + 1]``, and differs from any similar set in that band
    by at most ``distances[e]`` shingles.
    """

    sizes: np.ndarray
    keys: np.ndarray
    rows: np.ndarray
    groups: np.ndarray
    distances: np.ndarray

    @classmethod
    def of(cls, texts: pa.ChunkedArray, similarity: SimilarityConfig) -> Signatures:
        shingles, offsets = similarity.shingle_sets(texts)
        sizes = np.diff(offsets)
        limits = similarity.band_limits()
        percent = similarity.percent
        nonempty_rows = np.flatnonzero(sizes)
        primary_bands = np.searchsorted(limits, sizes[nonempty_rows])
        needs_lower_band = (
            100 * limits[primary_bands - 1] >= percent * sizes[nonempty_rows]
        )
        lower_band_rows = nonempty_rows[needs_lower_band]
        lower_bands = primary_bands[needs_lower_band] - 1
        rows = np.append(nonempty_rows, lower_band_rows)
        bands = np.append(primary_bands, lower_bands)
        distances = np.append(
            sizes[nonempty_rows] * (100 - percent) // percent,
            (sizes[lower_band_rows] + limits[lower_bands])
            * (100 - percent)
            // (100 + percent),
        )

        n_groups = limits[bands] * (100 - percent) // percent // 2 + 1 + _SPARE_GROUPS
        group_offsets = lengths_to_offsets(n_groups)
        entry_shingles = shingles[concat_ranges(offsets[rows], sizes[rows])]
        cells = scale_hashes_to_range(
            entry_shingles, np.repeat(_CELLS_PER_GROUP * n_groups, sizes[rows])
        )
        cell_sums = np.zeros((group_offsets[-1], _CELLS_PER_GROUP), np.uint64)
        np.add.at(
            cell_sums.ravel(),
            cells + np.repeat(_CELLS_PER_GROUP * group_offsets[:-1], sizes[rows]),
            entry_shingles,
        )
        subset_sums = cell_sums @ (1 - np.eye(_CELLS_PER_GROUP, dtype=np.uint64))
        subset_salts = mix64(
            concat_ranges(bands << 40, _CELLS_PER_GROUP * n_groups).view(np.uint64)
        )
        return cls(
            sizes,
            mix64(subset_sums.ravel() + subset_salts),
            np.repeat(rows, _CELLS_PER_GROUP * n_groups),
            group_offsets,
            distances,
        )

    def rarest_shared(self, frequencies: np.ndarray) -> np.ndarray:
        """Return the indices of the signatures to use as join keys, given their corpus frequencies."""
        is_shared = frequencies > 1
        n_singletons = _CELLS_PER_GROUP - is_shared.reshape(
            -1, _CELLS_PER_GROUP
        ) @ np.ones(_CELLS_PER_GROUP, np.int64)
        # Singleton signatures sort first. They imply differences from every other set, reducing the distance budget.
        distance_budget = self.distances - row_sums(
            np.sign(n_singletons) + (n_singletons == _CELLS_PER_GROUP), self.groups
        )
        signature_to_entry = np.repeat(
            offsets_to_row_indices(self.groups), _CELLS_PER_GROUP
        )
        candidates = np.flatnonzero(
            is_shared & (distance_budget >= 0)[signature_to_entry]
        )
        candidates = candidates[
            np.lexsort(
                (
                    self.keys[candidates],
                    signature_to_entry[candidates] << 32 | frequencies[candidates],
                )
            )
        ]

        ranks = np.full((len(n_singletons), _CELLS_PER_GROUP), -1)
        ranks.ravel()[candidates] = np.arange(len(candidates))
        rank_in_group = (
            ranks[candidates // _CELLS_PER_GROUP] < np.arange(len(candidates))[:, None]
        ).sum(axis=1)
        # Changing a group's first signature takes one difference, and changing its last takes another.
        min_differences = lengths_to_offsets(
            (rank_in_group == 0) | (rank_in_group == _CELLS_PER_GROUP - 1)
        )[:-1]
        entries = signature_to_entry[candidates]
        return candidates[
            min_differences - min_differences[np.searchsorted(entries, entries)]
            <= distance_budget[entries]
        ]
