"""Text segmentation at token-safe boundaries, with a cache so that each distinct segment is encoded once.

A boundary is safe before a space, tab or line feed that is followed by a word character, and between
an ASCII letter and punctuation. The supported pre-tokenizers always start a new word there, and
composition and lowercasing normalizers never use context from across the boundary.
"""

from __future__ import annotations

import json
import os
import string
from array import array
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain, repeat
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from lagwise.llm.arrays import (
    balanced_row_ranges,
    lengths_to_offsets,
    pack,
    row_sums,
    unpack,
)
from lagwise.sources.storage import read_text

CACHE_BYTES = 160 << 20
ENCODE_BYTES = 32 << 10
_ENTRY_BYTES = 128

# First bytes of characters that are never whitespace: ASCII letters and digits, and all UTF-8 lead
# bytes except C2 and E1 to E3.
_WORD_START_BYTES = [
    *(string.ascii_letters + string.digits).encode(),
    *range(0xC3, 0xE1),
    *range(0xE4, 0xF5),
]
_IS_WORD_START = np.isin(np.arange(256), _WORD_START_BYTES)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_WHITESPACE = np.isin(np.arange(256), list(b" \t\n"))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b'!"#$%&()*+,-./:;?'))

# Tokenizer steps that are known to respect safe boundaries.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_PRE_TOKENIZERS = (
    {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)

Built = TypeVar("Built")


@dataclass(frozen=True)
class TokenizerFile:
    """A serialized tokenizer in the JSON format of the ``tokenizers`` library."""

    text: str

    @classmethod
    def read(
        cls, spark: SparkSession, name: str, folder: str | None = None
    ) -> TokenizerFile:
        """Read ``name`` from ``folder`` (default ``$TOKENIZER_DIR``). Paths without a URI scheme are local."""
        location = f"{folder or os.environ['TOKENIZER_DIR']}/{name}"
        return cls(
            read_text(
                spark,
                location if ":/" in location else f"file://{os.path.abspath(location)}",
            )
        )

    def config(self) -> dict:
        return json.loads(self.text)

    def per_worker(
        self, spark: SparkSession, factory: Callable[[str], Built]
    ) -> Callable[[], Built]:
        """Return a getter for use in tasks that calls ``factory(text)`` once per Python worker and caches it."""
        broadcast_state = spark.sparkContext.broadcast({"text": self.text})

        def get_or_create() -> Built:
            state = broadcast_state.value
            if "built" not in state:
                state["built"] = factory(state["text"])
            return state["built"]

        return get_or_create

    def library_encoder(self, spark: SparkSession) -> Callable[[], SegmentEncoder]:
        """Return a per-worker getter for a ``tokenizers`` encoder without truncation, padding or special tokens."""
        can_segment = supports_segmentation(self.config())

        def build_encoder(tokenizer_json: str) -> SegmentEncoder:
            tokenizer = Tokenizer.from_str(tokenizer_json)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            # Disable tokenizer parallelism by default because Spark already runs a task on every core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

            def encode_batch(segments: list[str]) -> list[list[int]]:
                return [
                    encoding.ids
                    for encoding in tokenizer.encode_batch_fast(
                        segments, add_special_tokens=False
                    )
                ]

            return SegmentEncoder(encode_batch, can_segment)

        return self.per_worker(spark, build_encoder)


def supports_segmentation(config: dict) -> bool:
    """Return whether the tokenizer is known to produce the same ids with and without segmentation."""
    normalizers = _steps(config["normalizer"], "normalizers")
    splitter, *remaining_steps = _steps(config["pre_tokenizer"], "pretokenizers") or [
        {}
    ]
    return (
        all(step in _LOCAL_NORMALIZERS for step in normalizers)
        and any(
            supported.items() <= splitter.items() for supported in _WORD_PRE_TOKENIZERS
        )
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and all(map(_is_segment_safe_token, config["added_tokens"]))
    )


def _steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []


def _is_segment_safe_token(token: dict) -> bool:
    """Return whether an added token matches regardless of context and is never split or separated from a space."""
    is_unsplit = (
        len(split_at_safe_boundaries(*unpack(pa.array([f"a {token['content']}a"]))))
        == 2
    )
    return is_unsplit and not (
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or token["normalized"]
    )


def split_at_safe_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the segment offsets for the given texts. Empty texts have no segments."""
    is_boundary = np.zeros(len(data) + 1, bool)
    candidates = np.flatnonzero(data[1:-1] < ord("A"))
    before, byte, after = (data[shift:].take(candidates) for shift in range(3))
    is_boundary[1:][candidates] = (
        _IS_WHITESPACE[byte] & _IS_WORD_START[after]
        | _IS_LETTER[before] & _IS_PUNCTUATION[byte]
    )
    # Ignore boundaries at a text's last byte, where the lookahead byte belongs to the next text.
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class SegmentEncoder:
    """Encodes texts by segment and caches the results, clearing the cache when it exceeds ``cache_bytes``.

    ``encode_batch`` receives the uncached segments in batches of about ``ENCODE_BYTES``. If ``cut`` is
    false, each text is treated as a single segment.
    """

    def __init__(
        self,
        encode_batch: Callable[[list[str]], Sequence[Sequence[int]]],
        cut: bool,
        cache_bytes: int = CACHE_BYTES,
    ):
        self._encode_batch = encode_batch
        self._cut = cut
        self._cache_bytes = cache_bytes
        self._forget()

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        entries, offsets = self._entries(texts)
        return row_sums(np.asarray(self._lengths)[entries], offsets)

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offset into them."""
        entries, offsets = self._entries(texts)
        cached_ids = pack(
            np.asarray(self._ids), lengths_to_offsets(np.asarray(self._lengths))
        )
        ids, segment_offsets = unpack(cached_ids.take(entries), np.uint32)
        return ids, segment_offsets[offsets]

    def _forget(self) -> None:
        self._entry_of: dict[bytes, int] = {}
        self._ids, self._lengths, self._held = array("I"), array("I"), 0

    def _entries(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the cache index of each segment, and each text's offset into the segments."""
        if self._held + 4 * len(self._ids) > self._cache_bytes:
            self._forget()
        data, offsets = unpack(texts)
        segment_offsets = (
            split_at_safe_boundaries(data, offsets) if self._cut else np.unique(offsets)
        )
        segments = pack(data, segment_offsets).dictionary_encode()
        distinct_segments = segments.dictionary.to_numpy(zero_copy_only=False)
        entries = np.fromiter(
            map(self._entry_of.get, distinct_segments, repeat(-1)),
            np.int64,
            len(distinct_segments),
        )
        cache_misses = np.flatnonzero(entries < 0)
        entries[cache_misses] = len(self._lengths) + np.arange(len(cache_misses))
        self._learn(distinct_segments[cache_misses].tolist())
        return entries[segments.indices.to_numpy()], np.searchsorted(
            segment_offsets, offsets
        )

    def _learn(self, segments: list[bytes]) -> None:
        offsets = lengths_to_offsets(
            np.fromiter(map(len, segments), np.int64, len(segments))
        )
        n_cached = len(self._lengths)
        self._entry_of.update(zip(segments, range(n_cached, n_cached + len(segments))))
        self._held += int(offsets[-1]) + _ENTRY_BYTES * len(segments)
        for start, stop in balanced_row_ranges(offsets, ENCODE_BYTES):
            encoded = self._encode_batch(
                [segment.decode() for segment in segments[start:stop]]
            )
            self._ids.extend(chain.from_iterable(encoded))
            self._lengths.extend(map(len, encoded))
