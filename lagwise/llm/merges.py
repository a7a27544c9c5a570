"""Apply byte-pair encoding (BPE) merges to a word, lowest rank first, breaking ties left to right."""

from __future__ import annotations

import heapq
from collections.abc import Iterable
from itertools import pairwise, repeat

SHORT_WORD_LENGTH = 256
_NO_MERGE_RANK = 1 << 29


class MergeRules:
    """BPE merge rules ``(left id, right id, merged id)``, ordered from highest to lowest priority."""

    def __init__(self, rules: Iterable[tuple[int, int, int]]):
        self._rank_of: dict[tuple[int, int], int] = {}
        self._merged: list[int] = []
        for left_id, right_id, merged_id in rules:
            self._rank_of[left_id, right_id] = len(self._merged)
            self._merged.append(merged_id)

    def apply(self, tokens: list[int]) -> list[int]:
        """Merge a word's byte-level token ids until no rule applies. May modify ``tokens`` in place."""
        return (
            self.by_rank_array(tokens)
            if len(tokens) <= SHORT_WORD_LENGTH
            else self.by_heap(tokens)
        )

    def by_rank_array(self, tokens: list[int]) -> list[int]:
        """Merge by repeatedly scanning for the lowest rank. ``ranks[i]`` is the rank of the pair starting at ``i``."""
        get_rank = self._rank_of.get
        merged_ids = self._merged
        ranks = list(map(get_rank, pairwise(tokens), repeat(_NO_MERGE_RANK)))
        while ranks and (min_rank := min(ranks)) != _NO_MERGE_RANK:
            pos = ranks.index(min_rank)
            tokens[pos] = token = merged_ids[min_rank]
            del tokens[pos + 1], ranks[pos]
            if pos:
                ranks[pos - 1] = get_rank((tokens[pos - 1], token), _NO_MERGE_RANK)
            if pos < len(ranks):
                ranks[pos] = get_rank((token, tokens[pos + 1]), _NO_MERGE_RANK)
        return tokens

    def by_heap(self, tokens: list[int]) -> list[int]:
        """Apply the same merges in O(n log n) with a heap, for long words where repeated scans would stall a task."""
        sentinel = -1
        tokens = [sentinel, *tokens, sentinel]
        prev_pos = list(range(-1, len(tokens)))
        next_pos = list(range(1, len(tokens) + 1))

        def rank_at(pos: int) -> int:
            return self._rank_of.get(
                (tokens[pos], tokens[next_pos[pos]]), _NO_MERGE_RANK
            )

        heap = sorted((rank_at(pos), pos) for pos in range(len(tokens) - 1))
        while heap[0][0] != _NO_MERGE_RANK:
            rank, pos = heapq.heappop(heap)
            if rank == rank_at(pos):
                tokens[pos], tokens[next_pos[pos]] = self._merged[rank], sentinel
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for changed_pos in (prev_pos[pos], pos):
                    heapq.heappush(heap, (rank_at(changed_pos), changed_pos))
        return [token for token in tokens if token != sentinel]
