"""Byte-level BPE encoding and decoding of a documents table.

Token ids are packed into one binary value per document as little-endian unsigned 32-bit integers, which
avoids per-id overhead in Spark. No shuffle is required.

Rows are processed independently, including duplicates and rows with a null ``doc_id``. Null or empty text
encodes to no tokens, and null or empty ``ids`` decode to an empty string. Texts and words are never
truncated. Other columns are ignored, and empty input produces no rows.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from tokenizers.pre_tokenizers import ByteLevel

from lagwise.llm.arrays import map_text_batches, pack, unpack
from lagwise.llm.corpus import select_texts
from lagwise.llm.merges import MergeRules
from lagwise.llm.segments import SegmentEncoder, TokenizerFile, supports_segmentation

ID_TYPE = np.dtype("<u4")
# Smaller than the default because each worker also holds the merge tables as Python objects.
_CACHE_BYTES = 64 << 20

# Byte-level vocabularies represent these bytes as the corresponding Latin-1 characters, and all other
# bytes as consecutive code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(code): byte
    for code, byte in enumerate(sorted({*range(0x100)} - {*_PRINTABLE_BYTES}), 0x100)
}


def encode(docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``n_tokens`` and ``ids``. Special tokens in the text map to their ids."""
    get_codec = _codec_factory(docs.sparkSession, tokenizer)
    return map_text_batches(
        select_texts(docs),
        lambda batch: get_codec().encode(batch),
        "n_tokens long, ids binary",
    )


def decode(encoded_df: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Decode ``ids``, returning ``doc_id`` and ``text``. Unknown ids are skipped and invalid UTF-8 becomes U+FFFD."""
    get_codec = _codec_factory(encoded_df.sparkSession, tokenizer)
    ids_df = encoded_df.select("doc_id", coalesce("ids", lit(b"")).alias("text"))
    return map_text_batches(
        ids_df, lambda batch: [get_codec().decode(batch)], "text string"
    )


def round_trip(docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Return the :func:`encode` columns plus the ``decoded`` text, computed in a single Python pass."""
    get_codec = _codec_factory(docs.sparkSession, tokenizer)

    def encode_and_decode(batch: pa.Array) -> list:
        token_counts, ids = get_codec().encode(batch)
        return [token_counts, ids, get_codec().decode(ids)]

    return map_text_batches(
        select_texts(docs),
        encode_and_decode,
        "n_tokens long, ids binary, decoded string",
    )


def _codec_factory(
    spark: SparkSession, tokenizer: TokenizerFile
) -> Callable[[], Codec]:
    config = tokenizer.config()
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model["type"] != "BPE"
        or config["normalizer"]
        or not {
            "type": "ByteLevel",
            "use_regex": True,
            "add_prefix_space": False,
        }.items()
        <= pre_tokenizer.items()
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("lstrip", "rstrip", "single_word")
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")
    return tokenizer.per_worker(
        spark, lambda config_json: Codec(json.loads(config_json))
    )


class Codec:
    """Encodes and decodes Arrow columns using a tokenizer's vocabulary and merge rules."""

    def __init__(self, config: dict):
        vocabulary = config["model"]["vocab"]
        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in config["model"]["merges"]
        )
        self.merges = MergeRules(
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        )
        self._id_of_letter = {char: vocabulary[char] for char in _CHAR_TO_BYTE}
        self._id_of_special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        special_pattern = "|".join(
            map(re.escape, sorted(self._id_of_special, key=len, reverse=True))
        )
        self._specials = re.compile(f"({special_pattern or '(?!)'})")
        # Use the library's pre-tokenizer because word boundaries depend on its Unicode tables.
        self._splitter = ByteLevel(add_prefix_space=False)
        self._segments = SegmentEncoder(
            self._encode_segments, supports_segmentation(config), _CACHE_BYTES
        )

        id_to_bytes = {
            token_id: bytes(map(_CHAR_TO_BYTE.get, token))
            for token, token_id in vocabulary.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._id_of_special.items()
        }
        self._spellings = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 2)
            ],
            pa.large_binary(),
        )

    def encode(self, batch: pa.Array) -> list:
        """Return the token count and packed token ids for each text."""
        ids, offsets = self._segments.ids(batch)
        return [np.diff(offsets), pack(ids.astype(ID_TYPE, copy=False), offsets)]

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        ids, offsets = unpack(packed_ids, ID_TYPE)
        token_bytes, byte_offsets = unpack(
            self._spellings.take(np.minimum(ids, len(self._spellings) - 1))
        )
        byte_strings = pack(token_bytes, byte_offsets[offsets]).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in byte_strings], pa.large_string()
        )

    def _encode_segments(self, segments: list[str]) -> list[list[int]]:
        return list(map(self._encode_segment, segments))

    def _encode_segment(self, segment: str) -> list[int]:
        ids = []
        for chunk in self._specials.split(segment):
            if chunk in self._id_of_special:
                ids.append(self._id_of_special[chunk])
            else:
                for word, _ in self._splitter.pre_tokenize_str(chunk):
                    ids += self.merges.apply(
                        [self._id_of_letter[char] for char in word]
                    )
        return ids
