"""Apply NumPy functions to groups of bounded size that Spark has shuffled and sorted."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lagwise.session import shuffle_partition_count

# Kernel return type: equal-length columns keyed by name. NaN becomes null.
Columns = Mapping[str, Sequence]

# Just under the upper limit of glibc's dynamic mmap threshold.
_MALLOC_WARMUP_BYTES = 31 << 20


class Group:
    """A contiguous slice of an Arrow table. Groups from the same table share a cache of NumPy conversions."""

    def __init__(
        self,
        table: pa.Table,
        rows: slice | None = None,
        numpy_cache: dict | None = None,
    ):
        self._table = table
        self._rows = rows or slice(0, len(table))
        self._converted = {} if numpy_cache is None else numpy_cache

    def __len__(self) -> int:
        return self._rows.stop - self._rows.start

    def __getitem__(self, name: str) -> np.ndarray:
        """Return a column as a NumPy array; null doubles become NaN."""
        if name not in self._converted:
            self._converted[name] = self._table[name].to_numpy()
        return self._converted[name][self._rows]

    def columns(self, names: Sequence[str]) -> np.ndarray:
        """Return numeric columns as a matrix with one row per column."""
        return np.array([self[name] for name in names], dtype=np.float64)

    def arrow(self, name: str) -> pa.Array:
        return self._table[name][self._rows].combine_chunks()


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[Group], Columns],
    schema: str,
    order: Sequence[str] = (),
    partition_id: Column | None = None,
) -> DataFrame:
    """Apply ``kernel`` to each group sorted by ``order``, returning the keys and the columns in ``schema``.

    Each group is held in memory, so the caller must bound its size. Unlike ``applyInArrow``, this sends many small
    groups in one batch. Groups are hash-partitioned, or assigned by ``partition_id`` modulo the partition count.
    """
    output_schema = _output_schema(rows, keys, schema)
    arrow_schema = to_arrow_schema(output_schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _align_batches_to_groups(batches, keys):
            starts, numpy_cache = _group_starts(table, keys), {}
            results = [
                kernel(Group(table, slice(*bounds), numpy_cache))
                for bounds in pairwise([*starts, len(table)])
            ]
            yield from _assemble_results(
                table.select(keys).take(starts), results, arrow_schema
            ).to_batches()

    partitioned_df = (
        _repartition_by_keys(rows, keys)
        if partition_id is None
        else rows.repartitionById(
            shuffle_partition_count(rows.sparkSession), partition_id
        )
    )
    return partitioned_df.sortWithinPartitions(*keys, *order).mapInArrow(
        apply_kernel, output_schema
    )


def map_packed_groups(
    rows: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[Group], Columns],
    schema: str,
) -> DataFrame:
    """Like :func:`map_groups`, but load only one group at a time, for rows that each pack many values."""
    output_schema = _output_schema(rows, keys, schema)
    arrow_schema = to_arrow_schema(output_schema)

    def apply_kernel(table: pa.Table) -> pa.Table:
        return _assemble_results(
            table.select(keys)[:1], [kernel(Group(table))], arrow_schema
        )

    return (
        _repartition_by_keys(rows, keys)
        .groupBy(*keys)
        .applyInArrow(apply_kernel, output_schema)
    )


def map_cogroups(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[Group, list[dict]], Columns],
    schema: str,
) -> DataFrame:
    """Like :func:`map_groups`, but also pass the group's ``lookup_df`` records, which are too large to join per row.

    Keys present in only one of the two DataFrames are skipped.
    """
    output_schema = _output_schema(rows, keys, schema)
    arrow_schema = to_arrow_schema(output_schema)

    def apply_kernel(table: pa.Table, lookup_table: pa.Table) -> pa.Table:
        if not len(table) or not len(lookup_table):
            return arrow_schema.empty_table()
        return _assemble_results(
            table.select(keys)[:1],
            [kernel(Group(table), lookup_table.to_pylist())],
            arrow_schema,
        )

    # The two sides often share lineage; fresh aliases avoid ambiguous column references.
    left, right = (
        _repartition_by_keys(df.toDF(*df.columns), keys).groupBy(*keys)
        for df in (rows, lookup_df)
    )
    return left.cogroup(right).applyInArrow(apply_kernel, output_schema)


def rows_to_columns(names: Sequence[str], rows: Sequence[tuple]) -> Columns:
    return {name: [row[index] for row in rows] for index, name in enumerate(names)}


def arrays_to_matrix(arrays: pa.Array) -> np.ndarray:
    """Convert a column of equal-length double arrays to a matrix with one row per array; null becomes NaN."""
    values = arrays.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(arrays), len(values) // max(len(arrays), 1))


def matrix_to_arrays(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to a column of arrays; NaN becomes null."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), from_pandas=True))


def reuse_freed_memory() -> None:
    """Make this worker reuse freed array memory instead of mapping new pages for each allocation.

    glibc reuses blocks up to the size of the largest one freed so far. The warm-up block is never accessed.
    """
    np.empty(_MALLOC_WARMUP_BYTES, np.uint8)


def _repartition_by_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition with an explicit count so CPU-heavy kernels keep their parallelism even on small shuffles."""
    return rows.repartition(shuffle_partition_count(rows.sparkSession), *keys)


def _output_schema(rows: DataFrame, keys: Sequence[str], schema: str) -> StructType:
    return StructType(
        [rows.schema[key] for key in keys] + StructType.fromDDL(schema).fields
    ).toNullable()


def _group_starts(rows: pa.Table, keys: Sequence[str]) -> list[int]:
    key_changed = np.any(
        [pc.not_equal(rows[key][1:], rows[key][:-1]).to_numpy() for key in keys], axis=0
    )
    return [0, *(key_changed.nonzero()[0] + 1).tolist()]


def _align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Split and concatenate sorted batches into tables so that no group spans two tables."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_row = [previous[-1:] for previous in buffered[-1:]]
        if last_start := _group_starts(pa.Table.from_batches([*last_row, batch]), keys)[
            -1
        ]:
            split_index = last_start - len(last_row)
            yield pa.Table.from_batches([*buffered, batch[:split_index]])
            buffered, batch = [], batch[split_index:]
        buffered.append(batch)
    if buffered:
        yield pa.Table.from_batches(buffered)


def _assemble_results(
    keys: pa.Table, results: Sequence[Columns], schema: pa.Schema
) -> pa.Table:
    """Combine per-group kernel results into one table; ``keys`` has one row per group."""
    fields = list(schema)[keys.num_columns :]
    columns = keys.take(
        np.repeat(
            np.arange(len(keys)), [len(result[fields[0].name]) for result in results]
        )
    ).columns
    for field in fields:
        parts = [result[field.name] for result in results]
        if isinstance(parts[0], pa.Array):
            columns.append(pa.concat_arrays(parts))
        elif isinstance(parts[0], np.ndarray) and parts[0].ndim == 1:
            columns.append(
                pa.array(np.concatenate(parts), field.type, from_pandas=True)
            )
        else:
            columns.append(
                pa.array(list(chain.from_iterable(parts)), field.type, from_pandas=True)
            )
    return pa.table(columns, schema=schema)
