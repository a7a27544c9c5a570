"""A minimal perfect hash over 64-bit fingerprints (Limasset, Rizk, Chikhi and Peterlongo, 2017).

Each level hashes the remaining keys into a bit array. Collision-free keys set their bit; colliding keys
move to the next level. A key's slot is its bit's rank: the number of set bits before it. Each 32-bit word
is stored with its rank, so a lookup takes one read per level and visits 1.6 levels on average.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

from lagwise.llm.arrays import mix64, lengths_to_offsets, scale_hashes_to_range

WORD_DTYPE = np.dtype([("bits", "<u4"), ("rank", "<u4")])
_WORD_BITS = 32
_BITS_PER_KEY = 2


def build_perfect_hash(keys: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Build a perfect hash over distinct ``keys``, returning the word count per level and the concatenated words."""
    if len(np.unique(keys)) < len(keys):
        raise ValueError("A perfect hash needs distinct keys")
    levels = []
    while len(keys):
        n_words = -(-_BITS_PER_KEY * len(keys) // _WORD_BITS)
        bit_positions = _bit_position(keys, len(levels), n_words)
        is_singleton = np.bincount(bit_positions, minlength=n_words * _WORD_BITS) == 1
        levels.append(np.packbits(is_singleton, bitorder="little").view("<u4"))
        keys = keys[~is_singleton[bit_positions]]
    words = np.zeros(sum(map(len, levels)), WORD_DTYPE)
    words["bits"] = np.concatenate(levels or [[]])
    words["rank"] = lengths_to_offsets(np.bitwise_count(words["bits"]))[:-1]
    return [len(level) for level in levels], words


def slots(
    keys: np.ndarray,
    words_per_level: Sequence[int],
    read_words: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Look up the slot of each key. An unknown key returns -1 or another key's slot."""
    key_slots = np.full(len(keys), -1)
    pending = np.arange(len(keys))
    level_offset = 0
    for level, n_words in enumerate(words_per_level):
        if not len(pending):
            break
        word_index, bit_index = np.divmod(
            _bit_position(keys[pending], level, n_words), _WORD_BITS
        )
        words = read_words(level_offset + word_index)
        is_set = (words["bits"] >> bit_index) & 1 == 1
        key_slots[pending[is_set]] = (
            words["rank"] + np.bitwise_count(words["bits"] & ((1 << bit_index) - 1))
        )[is_set]
        pending = pending[~is_set]
        level_offset = level_offset + n_words
    return key_slots


def _bit_position(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    return scale_hashes_to_range(
        mix64(mix64(keys) + np.uint64(level)), n_words * _WORD_BITS
    )
