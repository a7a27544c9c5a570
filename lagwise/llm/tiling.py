"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), on arrays of token hashes."""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np

from lagwise.llm.arrays import lengths_to_offsets
from lagwise.llm.words import rolling_hashes


class Tile(NamedTuple):
    pattern_start: int
    text_start: int
    length: int


def greedy_string_tiling(
    pattern: np.ndarray, text: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest common run of unmarked tokens, down to a length of ``min_match``.

    Ties are broken by earliest position in ``pattern``, then in ``text``. Each length is found by binary
    search using window hashes, which avoids enumerating all matching pairs on repetitive input.
    """
    sequences = (_TokenSequence(pattern), _TokenSequence(text))
    tiles = []
    max_length = min(len(pattern), len(text))
    while (
        length := _longest_match_length(*sequences, min_match, max_length)
    ) >= min_match:
        tiles += _mark_matches(*sequences, length)
        max_length = length - 1
    return tiles


class _TokenSequence:
    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.marked = np.zeros(len(tokens), bool)

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and hashes of all windows of ``length`` unmarked tokens."""
        marked_prefix_sums = lengths_to_offsets(self.marked)
        starts = np.flatnonzero(
            marked_prefix_sums[length:] == marked_prefix_sums[:-length]
        )
        return starts, rolling_hashes(self.tokens, length)[starts]

    def is_free(self, start: int, length: int) -> bool:
        """Return whether the window is unmarked.

        Checking the endpoints is enough: no existing tile is shorter than the window, so none lies strictly inside it.
        """
        return not (self.marked[start] or self.marked[start + length - 1])


def _longest_match_length(
    pattern: _TokenSequence, text: _TokenSequence, min_length: int, max_length: int
) -> int:
    """Return the longest unmarked match length, or ``min_length - 1`` if none. Tries the likeliest lengths first."""
    best_length = min_length - 1
    initial_probes = [max_length, min_length]
    while best_length < max_length:
        length = (
            initial_probes.pop()
            if initial_probes
            else (best_length + max_length + 1) // 2
        )
        if np.isin(text.free_windows(length)[1], pattern.free_windows(length)[1]).any():
            best_length = length
        else:
            max_length = length - 1
    return best_length


def _mark_matches(
    pattern: _TokenSequence, text: _TokenSequence, length: int
) -> list[Tile]:
    text_starts_by_hash: dict[int, list[int]] = {}
    for start, window_hash in zip(
        *(values.tolist() for values in text.free_windows(length))
    ):
        text_starts_by_hash.setdefault(window_hash, []).append(start)
    tiles = []
    for start, window_hash in zip(
        *(values.tolist() for values in pattern.free_windows(length))
    ):
        while text_starts_by_hash.get(window_hash) and pattern.is_free(start, length):
            text_start = heapq.heappop(text_starts_by_hash[window_hash])
            pattern_span = slice(start, start + length)
            text_span = slice(text_start, text_start + length)
            if text.is_free(text_start, length) and np.array_equal(
                pattern.tokens[pattern_span], text.tokens[text_span]
            ):
                pattern.marked[pattern_span] = text.marked[text_span] = True
                tiles.append(Tile(start, text_start, length))
    return tiles
