"""Train boosted-tree models, one per column and horizon, on the lag windows of many series.

Rows are sorted and binned once, then serialized into chunks at a few bytes per row regardless of window size. One
shuffle distributes every model's chunks across tasks, and :mod:`lagwise.models.passes` trains all models at once.
"""

from __future__ import annotations

import math
from binascii import a2b_base64
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import accumulate, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import base64, col, lit, pmod, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lagwise.functions.columns import alias_columns
from lagwise.models import binning
from lagwise.models.histograms import MAX_ROWS, LagWindows
from lagwise.models.passes import Batch, boost_in_passes
from lagwise.models.trees import Model
from lagwise.operators.kernels import (
    Columns,
    Group,
    arrays_to_matrix,
    rows_to_columns,
    map_groups,
)
from lagwise.operators.series import SeriesFrame
from lagwise.session import group_limit
from lagwise.settings import BoostSettings, Settings

_WINDOWS_PER_CHUNK = 2_048
# Tasks read their windows in batches; this many windows produce a cached block of about 200 MB.
_WINDOWS_PER_TASK = 12_000_000
_MAX_VALUES_PER_BATCH = 1 << 20
_BLOCK_FIELDS = {
    "pool": "bigint",
    **dict.fromkeys(["positions", "values", "weights", "held_out"], "binary"),
}
_BLOCK_DTYPES = (np.int64, np.float64, np.float64, np.bool_)
_VALUE_COUNT_FIELDS = {
    "pool": "bigint",
    "column": "int",
    "value": "double",
    "count": "bigint",
}
_CHUNK_FIELDS = {
    "model": "int",
    "salt": "bigint",
    **dict.fromkeys(["codes", "targets", "weights", "held_out"], "binary"),
}


class ModelKey(NamedTuple):
    """Identifies the model that predicts one ``column``, ``horizon`` rows ahead, for the series in one ``pool``."""

    pool: int
    horizon: int
    column: int


class _Block(NamedTuple):
    """Consecutive rows of a ``series``, which is identified by a hash of its key. Serializes to one table row."""

    series: int
    pool: int
    positions: np.ndarray
    values: np.ndarray
    weights: np.ndarray
    held_out: np.ndarray

    @staticmethod
    def pack(rows: Group) -> Columns:
        arrays = (
            rows["row_index"],
            arrays_to_matrix(rows.arrow("values")),
            rows["weight"],
            rows["held_out"],
        )
        buffers = (array.tobytes() for array in map(np.asarray, arrays, _BLOCK_DTYPES))
        return rows_to_columns(list(_BLOCK_FIELDS), [(rows["pool"][0], *buffers)])

    @classmethod
    def unpack(cls, series: int, pool: int, *buffers: bytes) -> _Block:
        positions, values, weights, held_out = map(
            np.frombuffer, buffers, _BLOCK_DTYPES
        )
        return cls(
            series,
            pool,
            positions,
            values.reshape(len(positions), -1),
            weights,
            held_out,
        )


def is_held_out(settings: BoostSettings, *id_columns: Column | str) -> Column:
    """Return whether a window is in the validation set, using a deterministic hash-based split."""
    fraction = settings.validation_fraction if settings.early_stopping else 0.0
    return (
        pmod(xxhash64(lit(settings.random_state), *id_columns), 1_000_000)
        < fraction * 1_000_000
    )


def train_models(
    series: SeriesFrame,
    values: Column,
    weight: Column,
    held_out: Column,
    settings: Settings,
    horizons: Sequence[int] = (1,),
    pool: Column | int = 0,
) -> dict[ModelKey, Model]:
    """Train one model per horizon and element of ``values`` on the windows of all series in each pool.

    ``weight`` and ``held_out`` apply to an indexed row as a target; rows with a null weight are not used as targets.
    ``pool`` assigns each series to one of a few independent sets. A pool with no target rows gets no models.
    """
    rows = series.blocks(settings.window_size + max(horizons) - 1).select(
        *series.block_keys,
        "row_index",
        *alias_columns(
            pool=lit(pool),
            values=values,
            weight=when(~col("_overlap"), weight),
            held_out=held_out,
        ),
    )
    blocks = map_groups(
        rows, series.block_keys, _Block.pack, _to_ddl(_BLOCK_FIELDS), ["row_index"]
    )
    # Bin fitting and encoding both read the sorted rows. Persist to disk to save memory for the windows every pass reads.
    blocks.persist(StorageLevel.DISK_ONLY)
    try:
        return _train_on_blocks(blocks, series.keys, settings, horizons)
    finally:
        blocks.unpersist()


def _train_on_blocks(
    blocks: DataFrame,
    series_keys: Sequence[str],
    settings: Settings,
    horizons: Sequence[int],
) -> dict[ModelKey, Model]:
    blocks = blocks.select(F.hash(*series_keys).alias("series"), *_BLOCK_FIELDS)
    pools = binning.fit_cuts(
        _map_blocks(blocks, _count_values, _VALUE_COUNT_FIELDS),
        settings.boosting.max_bins,
    )
    keys = [
        ModelKey(pool_id, horizon, column)
        for pool_id, (cuts, _) in pools.items()
        for horizon in horizons
        for column in range(len(cuts))
    ]
    if not keys:
        return {}
    cuts = {pool_id: fitted.cuts for pool_id, fitted in pools.items()}
    chunks = _map_blocks(
        blocks,
        partial(_build_chunks, keys=keys, cuts=cuts, window_size=settings.window_size),
        _CHUNK_FIELDS,
    )
    partitioned = _partition_chunks(chunks, [pools[key.pool].n_rows for key in keys])
    bins = [binning.n_codes(cuts[key.pool]) for key in keys]
    batches = partitioned.rdd.mapPartitions(
        partial(_iter_batches, bins=bins, window_size=settings.window_size)
    )
    learners = boost_in_passes(batches, len(keys), settings.boosting)
    return {
        key: learner.model(cuts[key.pool], settings.window_size)
        for key, learner in zip(keys, learners)
    }


def plan_partitions(
    sizes: Sequence[int], cores: int, min_per_task: int
) -> tuple[list[int], int]:
    """Return the shard count per model and the task count for round-robin assignment, given each model's window count.

    A pass takes as long as its slowest task, so tasks run in full waves across the cores and a large model has a shard
    in every task: no task idles while that model has large leaves or after another model has stopped. Each shard sends
    its own histograms, so a small model is split only enough to use the cores, with a minimum of two shards.
    """
    total = sum(sizes)
    waves = math.ceil(total / cores / _WINDOWS_PER_TASK)
    n_tasks = max(
        2, min(math.ceil(total / min(min_per_task, _WINDOWS_PER_TASK)), waves * cores)
    )
    min_shards = [
        n_tasks if 2 * size >= n_tasks * MAX_ROWS else math.ceil(size / MAX_ROWS)
        for size in sizes
    ]
    shard_counts = [
        max(2, math.ceil(size * n_tasks / total), count)
        for size, count in zip(sizes, min_shards)
    ]
    # Additional tasks would not reduce the maximum load per task.
    return shard_counts, math.ceil(
        sum(shard_counts) / math.ceil(sum(shard_counts) / n_tasks)
    )


def _partition_chunks(pieces: DataFrame, sizes: Sequence[int]) -> DataFrame:
    spark = pieces.sparkSession
    shard_counts, n_tasks = plan_partitions(
        sizes, spark.sparkContext.defaultParallelism, group_limit(spark)
    )
    offset, n_shards = (
        lit(lookup)[col("model")]
        for lookup in (list(accumulate(shard_counts, initial=0)), shard_counts)
    )
    partitioned = pieces.repartitionById(
        n_tasks, offset + pmod(F.hash("salt"), n_shards)
    )
    # Sorting here would attach the whole query plan to every task of every pass, and each would report all its metrics.
    # Use base64 because Spark re-encodes binary data byte by byte for a Python RDD, but copies ASCII text unchanged.
    return partitioned.select(
        "model",
        *(base64(name) for name, dtype in _CHUNK_FIELDS.items() if dtype == "binary"),
    )


def _to_ddl(fields: Mapping[str, str]) -> str:
    return ", ".join(map(" ".join, fields.items()))


def _map_blocks(
    blocks: DataFrame,
    kernel: Callable[[list[_Block]], Columns],
    fields: Mapping[str, str],
) -> DataFrame:
    """Deserialize blocks and apply ``kernel`` in batches, each from a single pool and with a bounded number of values."""
    schema = to_arrow_schema(StructType.fromDDL(_to_ddl(fields)))

    def apply_kernel(pending: list[_Block]) -> Iterator[pa.RecordBatch]:
        for pool in {block.pool for block in pending}:
            result = kernel([block for block in pending if block.pool == pool])
            yield pa.record_batch(
                [
                    pa.array(result[field.name], field.type, from_pandas=True)
                    for field in schema
                ],
                schema,
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending, n_values = [], 0
        for row in (row for batch in batches for row in zip(*batch.columns)):
            pending.append(_Block.unpack(*(cell.as_py() for cell in row)))
            n_values += pending[-1].values.size
            if n_values >= _MAX_VALUES_PER_BATCH:
                yield from apply_kernel(pending)
                pending, n_values = [], 0
        yield from apply_kernel(pending)

    return blocks.mapInArrow(process_partition, _to_ddl(fields))


def _count_values(blocks: Sequence[_Block]) -> Columns:
    value_counts = binning.count_values(
        np.concatenate([block.values[~np.isnan(block.weights)] for block in blocks])
    )
    return {"pool": np.full(len(value_counts["count"]), blocks[0].pool), **value_counts}


def _build_chunks(
    blocks: Sequence[_Block],
    keys: Sequence[ModelKey],
    cuts: Mapping[int, list],
    window_size: int,
) -> Columns:
    chunks = (
        _cut(block, keys, cuts[block.pool], window_size)
        for block in blocks
        if block.pool in cuts
    )
    return rows_to_columns(list(_CHUNK_FIELDS), list(chain.from_iterable(chunks)))


def _cut(
    block: _Block, keys: Sequence[ModelKey], cuts: list, window_size: int
) -> Iterator[tuple]:
    """Split a block into chunks that start with their own lookback rows, so they can be concatenated in any order.

    The chunks omit weights if all of the block's weights are 1.
    """
    series, pool, index, values, weights, held_out = block
    codes = binning.encode(values, cuts)
    is_weighted = (weights[~np.isnan(weights)] != 1).any()
    models = [(model_id, key) for model_id, key in enumerate(keys) if key.pool == pool]
    for horizon in {key.horizon for _, key in models}:
        is_target = ~np.isnan(weights) & (index >= window_size + horizon - 1)
        target_indices = is_target.nonzero()[0]
        for start in range(0, len(target_indices), _WINDOWS_PER_CHUNK):
            first, last = target_indices[start : start + _WINDOWS_PER_CHUNK][[0, -1]]
            span = np.arange(first - window_size, last + 1)
            targets = np.where(
                is_target[span] & (span >= first), values[span].T, np.nan
            )
            features = codes[span - (horizon - 1)].tobytes()
            shared_fields = weights[span].tobytes() if is_weighted else b"", held_out[
                span
            ].tobytes()
            for model_id, key in models:
                if key.horizon == horizon:
                    yield model_id, series + int(index[first]), features, targets[
                        key.column
                    ].tobytes(), *shared_fields


def _iter_batches(
    pieces: Iterable[Row], bins: Sequence[int], window_size: int
) -> Iterator[Batch]:
    pending, row_counts = defaultdict(list), Counter()
    for model_id, *encoded_fields in pieces:
        codes, targets, weights, held_out = map(a2b_base64, encoded_fields)
        if row_counts[model_id] + len(held_out) >= MAX_ROWS:
            yield model_id, _concat_chunks(
                pending.pop(model_id), bins[model_id], window_size
            )
            row_counts[model_id] = 0
        pending[model_id].append((codes, targets, weights, held_out))
        row_counts[model_id] += len(held_out)
    for model_id in list(pending):
        yield model_id, _concat_chunks(
            pending.pop(model_id), bins[model_id], window_size
        )


def _concat_chunks(pieces: Sequence[tuple], bins: int, window_size: int) -> LagWindows:
    if any(weights for _, _, weights, _ in pieces):
        pieces = [
            (*rest, weights or np.ones(len(held_out)).tobytes(), held_out)
            for *rest, weights, held_out in pieces
        ]
    dtypes = (np.uint8, np.float64, np.float64, np.bool_)
    codes, *row_arrays = map(np.frombuffer, map(b"".join, zip(*pieces)), dtypes)
    targets, weights, held_out = (array[window_size:] for array in row_arrays)
    weights = (
        1.0 if not len(weights) or (weights[~np.isnan(targets)] == 1).all() else weights
    )
    return LagWindows(
        np.asfortranarray(codes.reshape(len(row_arrays[0]), -1)),
        targets,
        weights,
        held_out,
        bins,
    )
