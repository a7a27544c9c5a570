"""Exact substring deduplication against earlier documents, using suffix arrays built column by column.

Column-wise construction takes one pass per symbol of the longest string, so it needs many short strings.
Documents are therefore split into overlapping pieces (:mod:`pieces`) and shuffled by key into independent
collections, which co-locates all occurrences of a window:

1. Count keys across the corpus (:mod:`census`). A piece whose key occurs once has no duplicate windows.
2. Shuffle the remaining pieces to their key's bucket, deduplicating within each block first. To avoid skew,
   pieces with a hot key are split into single windows and partitioned by their own hashes.
3. Build each collection's Burrows-Wheeler transform and LCP array (:mod:`bwt`). A run of suffixes whose
   common prefix covers a full window is one repeated string, marked for removal in all but the first document.
4. Shuffle the removal marks back to their source blocks and remove the marked spans.

Hashes are used only for partitioning. Windows are compared by their bytes.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lagwise.llm import bwt
from lagwise.llm.arrays import (
    balanced_row_ranges,
    compress_rows,
    decompress_rows,
    lengths_to_offsets,
    pack,
    run_offsets,
    scale_hashes_to_range,
    unpack,
)
from lagwise.llm.census import BLOCK_BYTES, DocumentBlocks, KeyCounts
from lagwise.llm.pieces import MAX_WINDOWS, MIN_WINDOW, Pieces
from lagwise.llm.task_files import TaskFolder
from lagwise.sources.storage import create_scratch_folder

WINDOW_BYTES = 50
HOT_KEY_THRESHOLD = 20_000
_PIECES_PER_COLLECTION = 2048

# Removal mark for the piece at block offset ``at``: remove the windows in the ``windows`` bitmask, plus
# those removed from the piece at offset ``like``.
_MARK_DTYPE = np.dtype([("at", "<u4"), ("like", "<u4"), ("windows", "<u4")])
_MESSAGE_SCHEMA = """
    bucket long, sender long, strings binary, counts binary, keys binary, doc_ids binary, starts binary, marks binary"""
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def deduplicate_substrings(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    block_bytes: int = BLOCK_BYTES,
    hot_pieces: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Remove every ``window``-byte substring that also occurs in a document with a smaller ``doc_id``.

    Returns ``doc_id``, ``n_bytes``, the maximal ``removed`` byte spans, and the ``kept`` bytes, which may
    end mid-character. Matches are computed on the original input and never cross document boundaries.
    ``block_bytes`` and ``hot_pieces`` limit the work per task and do not affect the result.

    Null texts are treated as empty, texts shorter than ``window`` are unchanged, and long texts are read in
    full. Rows with the same id each produce a result and are not deduplicated against each other. Rows with
    a null id are dropped. Other columns are ignored, and empty input returns no rows.
    """
    if not MIN_WINDOW <= window <= bwt.MAX_LENGTH - MAX_WINDOWS:
        raise ValueError(
            f"window must be from {MIN_WINDOW} to {bwt.MAX_LENGTH - MAX_WINDOWS} bytes"
        )
    spark = docs.sparkSession
    blocks = DocumentBlocks.of(docs, block_bytes)
    folder = TaskFolder.make(spark, create_scratch_folder(spark, "suffixes"))
    build_messages = partial(
        _build_bucket_messages, n_buckets=blocks.count, hot_pieces=hot_pieces
    )
    messages_df = blocks.with_counts(
        partial(Pieces.of, window=window), build_messages, _MESSAGE_SCHEMA
    )
    marks_df = blocks.by_bucket(
        messages_df,
        partial(_mark_duplicate_windows, window=window, folder=folder),
        "block long, marks binary",
    )
    return blocks.with_answers(
        marks_df, partial(_remove_duplicate_spans, window=window), _RESULT_SCHEMA
    )


def _build_bucket_messages(
    block: pa.Table, pieces: Pieces, counts: KeyCounts, n_buckets: int, hot_pieces: int
) -> list:
    """Build one message per bucket with the block's distinct pieces, encoding in-block duplicates as marks."""
    is_repeated = counts.total > 1
    pieces = pieces.take(is_repeated).split(counts.total[is_repeated] > hot_pieces)
    pieces = pieces.take(
        np.argsort(scale_hashes_to_range(pieces.keys, n_buckets), kind="stable")
    )
    buckets = scale_hashes_to_range(pieces.keys, n_buckets)
    doc_ids = block["doc_id"].to_numpy()[pieces.rows]
    encoded = pack(*pieces.strings()).dictionary_encode()
    dict_indices = encoded.indices.to_numpy()
    is_first = np.diff(np.maximum.accumulate(dict_indices), prepend=-1) > 0
    first_indices = np.flatnonzero(is_first)[dict_indices]

    marks = np.zeros(len(first_indices), _MARK_DTYPE)
    marks["at"], marks["like"] = pieces.starts, pieces.starts[first_indices]
    marks["windows"] = np.where(
        doc_ids > doc_ids[first_indices], (1 << pieces.counts) - 1, 0
    )

    bucket_offsets = run_offsets(buckets)
    distinct_offsets, (strings, offsets) = lengths_to_offsets(is_first)[
        bucket_offsets
    ], unpack(encoded.dictionary)
    fields = (
        (pieces.counts, np.uint8),
        (pieces.keys, np.uint16),
        (doc_ids, np.int64),
        (pieces.starts, np.uint32),
    )
    return [
        buckets[bucket_offsets[:-1]],
        pa.repeat(block["block"][0], len(bucket_offsets) - 1),
        compress_rows(pack(strings, offsets[distinct_offsets])),
        *(
            pack(values[is_first].astype(dtype), distinct_offsets)
            for values, dtype in fields
        ),
        pack(marks[~is_first], bucket_offsets - distinct_offsets),
    ]


def _mark_duplicate_windows(
    received: pa.Table, window: int, folder: TaskFolder
) -> list:
    """Return each source block's removal marks for windows that also occur in a document with a smaller id."""
    counts, message_offsets = unpack(received["counts"])
    doc_ids = unpack(received["doc_ids"], np.int64)[0]
    offsets = lengths_to_offsets(counts + (window - 1))
    encoded = pack(
        decompress_rows(received["strings"], offsets[-1]), offsets
    ).dictionary_encode()
    dict_indices = encoded.indices.to_numpy()
    keys = np.zeros(len(encoded.dictionary), np.uint16)
    owner_ids = np.full(len(encoded.dictionary), doc_ids.max())
    keys[dict_indices] = unpack(received["keys"], np.uint16)[0]
    np.minimum.at(owner_ids, dict_indices, doc_ids)

    marks = np.zeros(len(dict_indices), _MARK_DTYPE)
    marks["at"] = marks["like"] = unpack(received["starts"], np.uint32)[0]
    for window_index, min_ids in enumerate(
        _min_owner_per_window(encoded.dictionary, keys, owner_ids, window, folder)
    ):
        marks["windows"] |= (min_ids[dict_indices] < doc_ids).astype(
            np.uint32
        ) << window_index
    has_duplicates = marks["windows"] > 0
    new_marks = pack(
        marks[has_duplicates], lengths_to_offsets(has_duplicates)[message_offsets]
    )
    return [
        np.tile(received["sender"].to_numpy(), 2),
        pa.concat_arrays([new_marks, pack(*unpack(received["marks"]))]),
    ]


def _min_owner_per_window(
    strings: pa.Array,
    keys: np.ndarray,
    owner_ids: np.ndarray,
    window: int,
    folder: TaskFolder,
) -> np.ndarray:
    """Return a matrix where ``[j, i]`` is the minimum owner id of strings containing window ``j`` of string ``i``."""
    order = np.argsort(keys, kind="stable")
    key_offsets = run_offsets(keys[order])
    groups = [
        order[key_offsets[lo] : key_offsets[hi]]
        for lo, hi in balanced_row_ranges(key_offsets, _PIECES_PER_COLLECTION)
    ]
    collections = [
        bwt.StringCollection(_columns(strings.take(group))) for group in groups
    ]
    lengths = np.diff(unpack(strings)[1])
    sentinel_id = np.iinfo(np.int64).max
    min_ids = np.full((MAX_WINDOWS, len(strings)), sentinel_id)
    for records, collection, group in zip(
        bwt.build_bwt(collections, folder), collections, groups
    ):
        suffixes = list(collection.suffix_ranks(records))[window:]
        string_indices = group[np.concatenate([indices for indices, _ in suffixes])]
        suffix_lengths = np.repeat(
            window + np.arange(len(suffixes)), [len(indices) for indices, _ in suffixes]
        )
        run_id_by_rank = np.cumsum(
            bwt.extract_lcp_array(records) < window, dtype=np.int32
        )
        run_ids = run_id_by_rank[np.concatenate([ranks for _, ranks in suffixes])]
        min_id_by_run = np.full(run_id_by_rank[-1] + 1, sentinel_id)
        np.minimum.at(min_id_by_run, run_ids, owner_ids[string_indices])
        min_ids[lengths[string_indices] - suffix_lengths, string_indices] = (
            min_id_by_run[run_ids]
        )
    return min_ids


def _columns(strings: pa.Array) -> np.ndarray:
    data, offsets = unpack(strings)
    lengths = np.diff(offsets)
    aligned = np.full((len(lengths), lengths.max() + 1), bwt.END_MARKER, np.uint8)
    aligned[np.arange(lengths.max(), -1, -1) < lengths[:, None]] = data
    return np.ascontiguousarray(aligned[:, ::-1].T)


def _remove_duplicate_spans(block: pa.Table, answers: pa.Table, window: int) -> list:
    data, offsets = unpack(block["text"])
    marks = unpack(answers["marks"], _MARK_DTYPE)[0]
    mask_by_offset = np.zeros(len(data), np.uint32)
    mask_by_offset[marks["at"]] = marks["windows"]
    removal_masks = marks["windows"] | mask_by_offset[marks["like"]]
    is_window_start = np.zeros(len(data), bool)
    for window_index in range(MAX_WINDOWS):
        is_window_start[
            marks["at"][(removal_masks >> window_index) & 1 == 1] + window_index
        ] = True

    windows = np.flatnonzero(is_window_start)
    doc_bounds = np.searchsorted(windows, offsets)
    is_span_start = np.append(np.diff(windows, prepend=0) > window, True)
    is_span_start[doc_bounds] = True
    edges = np.flatnonzero(is_span_start)
    starts = windows[edges[:-1]]
    ends = windows[edges[1:] - 1] + window
    span_offsets = np.searchsorted(edges, doc_bounds)

    run_lengths = np.diff(
        np.stack([starts, ends], axis=1).ravel(), prepend=0, append=len(data)
    )
    retained_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    doc_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    removed_spans = pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans)
    return [
        block["doc_id"],
        np.diff(offsets),
        removed_spans,
        pack(retained_bytes, offsets - lengths_to_offsets(ends - starts)[span_offsets]),
    ]
