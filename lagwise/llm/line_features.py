"""Language-agnostic per-line features for a batch of texts, scaled to [0, 1]."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from lagwise.llm.arrays import mix64, offsets_to_row_indices, row_sums, unpack
from lagwise.llm.words import (
    NON_WHITESPACE,
    dictionary_encode_spans,
    rolling_hashes,
    word_spans,
)

# Each byte class yields one feature, based on the fraction of the line's bytes in that class.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    ".,;:",
    "!?",
    "#*$%&@^~=+_",
    "|<>[]{}/\\",
)
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_BYTE_CLASSES)
            if chr(byte) in chars
        ),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)
_LINE_LENGTH_CAP = 4096
_WORD_LENGTH_CAP = 16

N_BASE_FEATURES = len(_BYTE_CLASSES) + 8
N_FEATURES = 3 * N_BASE_FEATURES


@dataclass(frozen=True)
class LineFeatures:
    """Per-line feature vectors and lengths. Text ``i`` spans lines ``offsets[i]:offsets[i + 1]``."""

    features: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> LineFeatures:
        """Concatenate each line's features with those of the previous and next line, zero-padded at text boundaries.

        Empty lines are skipped, but a text with only empty lines keeps one. Lengths include the newline.
        """
        data, offsets = unpack(texts)
        data = np.insert(data, offsets[1:], ord("\n"))
        offsets = offsets + np.arange(len(offsets))
        ends = np.flatnonzero(data == ord("\n"))
        starts = np.append(0, ends[:-1] + 1)
        keep_mask = ends > starts
        raw_line_offsets = np.searchsorted(starts, offsets)
        keep_mask[raw_line_offsets[:-1][row_sums(keep_mask, raw_line_offsets) == 0]] = (
            True
        )
        starts, ends = starts[keep_mask], ends[keep_mask]
        line_offsets = np.searchsorted(starts, offsets)

        base_features = _compute_base_features(
            data, offsets, starts, ends, offsets_to_row_indices(line_offsets)
        )
        prev_features = np.roll(base_features, 1, axis=0)
        next_features = np.roll(base_features, -1, axis=0)
        prev_features[line_offsets[:-1]] = next_features[line_offsets[1:] - 1] = 0
        return cls(
            np.hstack([base_features, prev_features, next_features]),
            ends - starts + 1,
            line_offsets,
        )


def _compute_base_features(
    data: np.ndarray,
    offsets: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    line_to_text: np.ndarray,
) -> np.ndarray:
    lengths = ends - starts + 1
    class_ids = np.frombuffer(data.tobytes().translate(_BYTE_TO_CLASS), np.uint8)
    class_fractions = [
        np.add.reduceat(class_ids == class_id, starts, dtype=np.int32) / lengths
        for class_id in range(len(_BYTE_CLASSES))
    ]

    spans, text_word_offsets = word_spans(data, offsets, NON_WHITESPACE)
    words = mix64(dictionary_encode_spans(data, spans)[1].astype(np.uint64) + 1)
    line_word_offsets = np.append(np.searchsorted(spans[:, 0], starts), len(spans))
    n_words = np.maximum(np.diff(line_word_offsets), 1)
    word_to_text = offsets_to_row_indices(text_word_offsets)
    trigrams = rolling_hashes(np.append(words, np.zeros(2, np.uint64)), 3)
    is_full_trigram = np.arange(len(words)) + 3 <= text_word_offsets[word_to_text + 1]
    is_repeated = np.zeros(len(words), bool)
    is_repeated[is_full_trigram] = (
        _count_occurrences_per_text(
            trigrams[is_full_trigram], word_to_text[is_full_trigram]
        )
        > 1
    )

    line_codes = dictionary_encode_spans(data, np.stack([starts, ends], axis=1))[
        1
    ].astype(np.uint64)
    columns = [
        *np.sqrt(class_fractions),
        np.ones(len(starts)),
        np.log(lengths) / np.log(_LINE_LENGTH_CAP),
        row_sums(spans[:, 1] - spans[:, 0], line_word_offsets)
        / n_words
        / _WORD_LENGTH_CAP,
        row_sums(spans[:, 1] - spans[:, 0] <= 3, line_word_offsets) / n_words,
        row_sums(is_repeated, line_word_offsets) / n_words,
        row_sums((words == np.roll(words, -1)) & is_full_trigram, line_word_offsets)
        / n_words,
        _count_occurrences_per_text(line_codes, line_to_text) > 1,
        np.isin(data[ends - 1], list(b".!?")),
    ]
    return np.minimum(np.stack(columns, axis=1, dtype=np.float32), 1)


def _count_occurrences_per_text(
    values: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return the number of times each value occurs within its text."""
    _, inverse, counts = np.unique(
        values + mix64(text_indices.view(np.uint64)),
        return_inverse=True,
        return_counts=True,
    )
    return counts[inverse]
