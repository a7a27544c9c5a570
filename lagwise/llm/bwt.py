"""Column-wise construction of the Burrows-Wheeler transform and LCP array for collections of short strings.

Implements the method of Bauer, Cox, Rosone and Sciortino ("Lightweight LCP construction for next-generation
sequencing datasets", 2012). Round j inserts each string's suffix of length j among the shorter suffixes:
the LF mapping gives its rank, and two range minimum queries give its LCP with each neighbour.
Partial arrays are spilled to disk between rounds, with one sequential read and write per round.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

from lagwise.llm.task_files import TaskFolder

# Sentinel for the start of a string, where the backward scan ends. This byte never occurs in UTF-8.
END_MARKER = 0xFF
MAX_LENGTH = 0xFF

# Each suffix record stores the preceding symbol in the low byte, and the length of the longest common
# prefix (LCP) with the previous suffix in sorted order in the high byte.
_RECORD_DTYPE = np.dtype("<u2")


class StringCollection:
    """BWT construction state for a collection of strings.

    ``columns[j, i]`` is the j-th symbol from the end of string ``i``, or ``END_MARKER`` if there is none.
    The last row of ``columns`` is all ``END_MARKER``.
    """

    def __init__(self, columns: np.ndarray):
        self.columns = columns
        self.n_strings = self.n_suffixes = columns.shape[1]
        self._strings = self._ranks = np.arange(self.n_strings)

    def empty_suffixes(self) -> np.ndarray:
        """Return the initial records, one for each string's empty suffix."""
        return self.columns[0].astype(_RECORD_DTYPE)

    def insert(self, records: np.ndarray, suffix_length: int) -> np.ndarray:
        """Return ``records`` with the suffixes of ``suffix_length`` inserted. All shorter suffixes must be present."""
        symbols = records.astype(np.uint8)
        lcp = (records >> 8).astype(np.uint8)
        is_active = symbols[self._ranks] != END_MARKER
        string_ids = self._strings[is_active]
        ranks = self._ranks[is_active]
        if not len(ranks):
            return records

        # LF mapping: suffixes with the same first symbol keep the relative order of their remainders.
        symbol_order = np.argsort(symbols, kind="stable")
        is_extended = np.zeros(len(records), bool)
        is_extended[ranks] = True
        sorted_positions = np.flatnonzero(is_extended.take(symbol_order))
        first_symbols = symbols[ranks]
        order = np.argsort(first_symbols, kind="stable")
        positions = np.empty_like(sorted_positions)
        positions[order] = sorted_positions

        prev_ranks, next_ranks = symbol_order.take(
            positions - 1, mode="clip"
        ), symbol_order.take(positions + 1, mode="clip")
        prev_ranks, next_ranks = (
            np.where(symbols[other] == first_symbols, other, ranks)
            for other in (prev_ranks, next_ranks)
        )
        prev_lcp, next_lcp = (
            lengths[order]
            for lengths in _extend_lcp(lcp, prev_ranks, ranks, next_ranks)
        )

        self._strings, self._ranks = (
            string_ids[order],
            sorted_positions + self.n_strings,
        )
        self.n_suffixes += len(ranks)
        merged = np.empty(self.n_suffixes, _RECORD_DTYPE)
        is_existing = np.ones(self.n_suffixes, bool)
        is_existing[self._ranks] = False
        merged[is_existing] = records
        merged[self._ranks] = (
            self.columns[suffix_length][self._strings]
            | prev_lcp.astype(_RECORD_DTYPE) << 8
        )
        has_next_lcp = next_lcp > 0
        merged.view(np.uint8)[1::2][self._ranks[has_next_lcp] + 1] = next_lcp[
            has_next_lcp
        ]
        return merged

    def suffix_ranks(
        self, records: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the string indices and ranks of the suffixes of length 0, 1, ..., given the final records."""
        symbols = records.astype(np.uint8)
        lf_mapping = np.empty(len(records), np.int32)
        lf_mapping[np.argsort(symbols, kind="stable")] = (
            np.arange(len(records), dtype=np.int32) + self.n_strings
        )
        string_ids = ranks = np.arange(self.n_strings)
        while len(string_ids):
            yield string_ids, ranks
            is_active = symbols.take(ranks) != END_MARKER
            string_ids = string_ids[is_active]
            ranks = lf_mapping.take(ranks[is_active])


def extract_lcp_array(records: np.ndarray) -> np.ndarray:
    """Extract the LCP array from the high byte of each record."""
    return records >> 8


def _extend_lcp(
    lcp: np.ndarray, prev_ranks: np.ndarray, ranks: np.ndarray, next_ranks: np.ndarray
) -> tuple:
    """Return each rank's LCP plus one with ``prev_ranks`` and ``next_ranks``, or 0 where the neighbour is itself."""
    # List the ranks in descending order so that reduceat does not scan the gaps between triples.
    bounds = np.stack([prev_ranks, ranks, next_ranks], axis=1)[::-1].ravel() + 1
    extended_lcp = (
        np.minimum.reduceat(np.append(lcp, np.uint8(0)), bounds).reshape(-1, 3)[::-1]
        + 1
    )
    return extended_lcp[:, 0] * (prev_ranks < ranks), extended_lcp[:, 1] * (
        next_ranks > ranks
    )


def build_bwt(
    collections: Sequence[StringCollection], folder: TaskFolder
) -> Iterator[np.ndarray]:
    """Yield the final records of each collection, keeping only one collection's records in memory at a time."""

    def write_spill_file(record_arrays: Iterable[np.ndarray]) -> str:
        file_name, stream = folder.create("round")
        with stream:
            for records in record_arrays:
                stream.write(records)
        return file_name

    def consume_spill_file(
        file_name: str,
    ) -> Iterator[tuple[StringCollection, np.ndarray]]:
        with folder.open(file_name) as stream:
            for collection in collections:
                yield collection, np.frombuffer(
                    stream.read(collection.n_suffixes * _RECORD_DTYPE.itemsize),
                    _RECORD_DTYPE,
                )
        folder.discard(file_name)

    file_name = write_spill_file(
        collection.empty_suffixes() for collection in collections
    )
    for length in range(
        1, max((len(collection.columns) for collection in collections), default=0)
    ):
        file_name = write_spill_file(
            collection.insert(records, length)
            for collection, records in consume_spill_file(file_name)
        )
    for _, records in consume_spill_file(file_name):
        yield records
