"""Vectorized 64-bit hashing of words and word n-grams over batches of texts."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import xxhash

from lagwise.llm.arrays import pack, unpack

# Lookup tables marking which byte values are part of a word. NON_WHITESPACE accepts everything except ASCII
# whitespace; LETTER_OR_DIGIT accepts ASCII letters, ASCII digits and all non-ASCII bytes.
NON_WHITESPACE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))
LETTER_OR_DIGIT = np.isin(
    np.arange(256),
    [*(string.ascii_letters + string.digits).encode(), *range(0x80, 0x100)],
)

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def word_spans(
    data: np.ndarray, offsets: np.ndarray, is_word_byte: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (start, end) byte span of each word, and each text's offset into those spans."""
    word_mask = np.frombuffer(
        b"\0" + data.tobytes().translate(is_word_byte.tobytes()) + b"\0", bool
    )
    boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1])
    text_breaks = np.repeat(
        np.unique(offsets[word_mask[offsets] & word_mask[offsets + 1]]), 2
    )
    spans = np.insert(
        boundaries, np.searchsorted(boundaries, text_breaks), text_breaks
    ).reshape(-1, 2)
    return spans, np.searchsorted(spans[:, 0], offsets)


def dictionary_encode_spans(
    data: np.ndarray, spans: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the dictionary of distinct strings in ``spans`` and each span's index into it."""
    with_gaps = pack(data, np.append(spans.ravel(), len(data)))
    encoded = with_gaps.take(np.arange(0, spans.size, 2)).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def word_hashes(
    texts: pa.Array | pa.ChunkedArray, is_word_byte: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each word, and each text's offset into those hashes."""
    data, offsets = unpack(texts)
    spans, word_offsets = word_spans(data, offsets, is_word_byte)
    distinct_words, word_ids = dictionary_encode_spans(data, spans)
    hashes = map(
        xxhash.xxh3_64_intdigest, distinct_words.to_numpy(zero_copy_only=False)
    )
    return np.fromiter(hashes, np.uint64, len(distinct_words))[word_ids], word_offsets


def rolling_hashes(tokens: np.ndarray, length: int) -> np.ndarray:
    """Return the Karp-Rabin hash, modulo 2**64, of each sliding window of ``length`` tokens."""
    if length > len(tokens):
        return tokens[:0]
    hashes, window_size = tokens, 1
    for bit in f"{length:b}"[1:]:
        hashes = (
            hashes[:-window_size]
            * np.uint64(pow(int(_HASH_BASE), window_size, 1 << 64))
            + hashes[window_size:]
        )
        window_size *= 2
        if bit == "1":
            hashes = hashes[:-1] * _HASH_BASE + tokens[window_size:]
            window_size = window_size + 1
    return hashes
