"""NumPy and Arrow helpers for ragged arrays: variable-length rows stored in one flat array.

Row ``i`` of a ragged array is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 2 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of integers or booleans. Empty rows sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return offsets that group each run of equal values into a row."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def balanced_row_ranges(offsets: np.ndarray, target_size: int) -> list[tuple[int, int]]:
    """Split rows into ranges that each hold fewer than ``target_size`` values, excluding their last row."""
    return list(pairwise(run_offsets(offsets[:-1] // target_size).tolist()))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def scale_hashes_to_range(
    hashes: np.ndarray, range_size: np.ndarray | int
) -> np.ndarray:
    """Map 64-bit hashes uniformly onto ``[0, range_size)``, preserving their order."""
    return (((hashes >> 32) * np.asarray(range_size, np.uint64)) >> 32).astype(np.int64)


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row offsets of a string or binary column, interpreting its bytes as ``dtype``."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return values.view(dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column that shares memory with ``values``. Inverse of :func:`unpack`."""
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    offsets_buffer = pa.py_buffer(np.asarray(offsets, np.int64) * values.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def compress_rows(column: pa.Array) -> pa.Array:
    """Compress each row with Zstandard, which compresses text much better than the shuffle codec."""
    codec = pa.Codec("zstd", 1)
    return pa.array(
        [codec.compress(row, asbytes=True) for row in column.to_pylist()],
        pa.large_binary(),
    )


def decompress_rows(column: pa.Array | pa.ChunkedArray, total_bytes: int) -> np.ndarray:
    """Decompress the output of :func:`compress_rows` into one flat array of ``total_bytes`` bytes."""
    return np.frombuffer(
        pa.Codec("zstd").decompress(unpack(column)[0], total_bytes), np.uint8
    )


def arrow_schema(df: DataFrame, schema_ddl: str) -> pa.Schema:
    """Convert a DDL string to the Arrow schema expected by the Spark session of ``df``."""
    use_large_types = (
        df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    return to_arrow_schema(
        StructType.fromDDL(schema_ddl), prefers_large_types=use_large_types
    )


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``batch_bytes`` of ``text`` each, regardless of row count."""
    for batch in batches:
        for start, stop in balanced_row_ranges(unpack(batch["text"])[1], batch_bytes):
            yield batch.slice(start, stop - start)


def map_text_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.Array], list],
    schema_ddl: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Replace ``text`` with the ``schema_ddl`` columns that ``batch_fn`` computes from each size-balanced batch."""
    passthrough_schema = df.drop("text").schema
    output_ddl = ", ".join(filter(None, [passthrough_schema.toDDL(), schema_ddl]))
    passthrough_cols = passthrough_schema.names
    schema = arrow_schema(df, output_ddl)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, batch_bytes):
            yield pa.record_batch(
                [*batch.select(passthrough_cols).columns, *batch_fn(batch["text"])],
                schema=schema,
            )

    return df.mapInArrow(process_partition, output_ddl)
