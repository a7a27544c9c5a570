"""Distributed gradient boosting, with one Spark job per pass over the training windows.

Each pass serves the pending histogram request of every model in training, growing all their trees by one level.
Splits and leaves use all windows, without sampling. Histograms are shuffled to one task per model, which finds the
best splits, and only those are collected to the driver. This is the only place that uses RDDs: hundreds of short
passes over cached NumPy arrays gain nothing from query planning and would incur its overhead every time.

Passes run in the JVM unless that is disabled. The Python fallback here is slower but produces identical models.
It serializes windows, requests and statistics as plain tuples, because the library's classes are pickled by value,
which would cost more than the aggregation in a short pass.
"""

from __future__ import annotations

import gc
import math
from collections.abc import Iterable, Iterator
from dataclasses import asdict
from functools import partial
from operator import itemgetter

import numpy as np
from pyspark import RDD, StorageLevel

from lagwise.models import compiled
from lagwise.models.boosting import Learner
from lagwise.models.histograms import (
    SplitCandidate,
    HistogramRequest,
    QuantizationScale,
    Split,
    HistogramStats,
    LagWindows,
)
from lagwise.models.jvm_passes import boost_in_jvm
from lagwise.models.splitting import build_next_level, with_split_candidates
from lagwise.operators.kernels import reuse_freed_memory
from lagwise.session import shipped_once
from lagwise.settings import BoostSettings

# A model ID and a batch of that model's windows.
Batch = tuple[int, LagWindows]
_SerializedBatch = tuple[int, tuple]
_ByModel = dict[int, tuple]
# Statistics keyed by (model ID, tree depth, reducer index within the model).
_KeyedStats = tuple[tuple[int, int, int], tuple]

# Completed trees are reapplied on every pass until this many accumulate, then subtracted from the cached residuals.
_STEPS_PER_SUBTRACTION = 2
# The batches are already bytes. Serializing them again would require decompressing them on every pass.
_CACHE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER
_PARTITIONS_PER_REDUCER = 32
# A union preserves partitioning only if all its inputs were partitioned with the same function object.
_GET_MODEL_ID = itemgetter(0)
# More live objects than any pass creates; only library imports exceed this count.
_GC_FREEZE_THRESHOLD = 20_000


def boost_in_passes(
    batches: RDD[Batch], n_models: int, settings: BoostSettings
) -> list[Learner]:
    """Train all models together. Batches are cached, and losing an executor only requires recomputing its batches."""
    sc = batches.context
    n_partitions = batches.getNumPartitions()
    n_reducers = max(1, math.ceil(n_partitions / _PARTITIONS_PER_REDUCER))
    n_search_tasks = max(1, min(n_models, n_partitions, sc.defaultParallelism))
    if compiled.is_enabled(sc):
        return boost_in_jvm(
            batches, n_models, settings, n_reducers, n_search_tasks, _CACHE_LEVEL
        )
    update_residuals, compute_stats, merge, search = (
        shipped_once(sc, func)
        for func in (_update_residuals, _answer, _merge, _search_splits)
    )
    learners = [Learner(settings) for _ in range(n_models)]
    n_subtracted = [0] * n_models
    cached_rdds = [batches.mapValues(tuple).persist(_CACHE_LEVEL)]

    def serialize_requests(questions: dict[int, HistogramRequest]) -> _ByModel:
        return {
            model_id: _serialize_request(request, n_subtracted[model_id])
            for model_id, request in questions.items()
        }

    def get_pending_requests() -> dict[int, HistogramRequest]:
        return {
            model_id: learner.question
            for model_id, learner in enumerate(learners)
            if learner.question
        }

    def grow_trees(questions: dict[int, HistogramRequest]) -> None:
        """Grow one tree per model. The split search is stateless because it rereads earlier levels' shuffle output."""
        requests_by_level, levels_rdd = [], None
        while questions:
            requests_by_level = [*requests_by_level, serialize_requests(questions)]
            stats_rdd = cached_rdds[-1].mapPartitionsWithIndex(
                partial(
                    compute_stats,
                    requests_by_level[-1],
                    len(requests_by_level) - 1,
                    n_reducers,
                )
            )
            if n_reducers > 1:
                stats_rdd = stats_rdd.partitionBy(
                    n_models * n_reducers, hash
                ).mapPartitions(merge)
            new_level_rdd = stats_rdd.partitionBy(n_search_tasks, _GET_MODEL_ID)
            levels_rdd = (
                levels_rdd.union(new_level_rdd) if levels_rdd else new_level_rdd
            )
            results = dict(
                levels_rdd.mapPartitions(
                    partial(search, requests_by_level, asdict(settings))
                ).collect()
            )
            while len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            for model_id in questions:
                learners[model_id].hear(
                    _deserialize_stats(*results[model_id])
                    if model_id in results
                    else HistogramStats()
                )
            questions = {
                model_id: request
                for model_id, request in get_pending_requests().items()
                if request.splits
            }

    try:
        while requests := get_pending_requests():
            if any(
                len(req.steps) - n_subtracted[model_id] >= _STEPS_PER_SUBTRACTION
                for model_id, req in requests.items()
            ):
                updated_rdd = cached_rdds[-1].mapPartitions(
                    partial(update_residuals, serialize_requests(requests))
                )
                cached_rdds.append(updated_rdd.persist(_CACHE_LEVEL))
                for model_id, request in requests.items():
                    n_subtracted[model_id] = len(request.steps)
            grow_trees(requests)
    finally:
        for cached_rdd in cached_rdds:
            cached_rdd.unpersist()
    return learners


def _serialize_request(request: HistogramRequest, n_subtracted: int) -> tuple:
    """Convert a request to plain tuples, omitting steps already subtracted from the cached residuals."""
    steps = [
        (list(map(tuple, splits)), values)
        for splits, values in request.steps[n_subtracted:]
    ]
    return (
        steps,
        request.scale and tuple(request.scale),
        list(map(tuple, request.splits)),
        request.leaves,
    )


def _restored(
    steps: list, scale: tuple | None, splits: list, leaves: list
) -> HistogramRequest:
    return HistogramRequest(steps, scale and QuantizationScale(*scale), splits, leaves)


def _deserialize_stats(
    extremes: np.ndarray, moments: np.ndarray, candidates: list
) -> HistogramStats:
    return HistogramStats(
        extremes,
        moments,
        (),
        [
            SplitCandidate(Split(*split), *child_totals)
            for split, *child_totals in candidates
        ],
    )


def _pair_batches_with_requests(
    questions: _ByModel, batches: Iterable[_SerializedBatch]
) -> Iterator[tuple[int, LagWindows, HistogramRequest]]:
    return (
        (model_id, LagWindows(*fields), _restored(*questions[model_id]))
        for model_id, fields in batches
        if model_id in questions
    )


def _update_residuals(
    questions: _ByModel, batches: Iterable[_SerializedBatch]
) -> Iterator[_SerializedBatch]:
    return (
        (model_id, tuple(windows.less(request.steps)))
        for model_id, windows, request in _pair_batches_with_requests(
            questions, batches
        )
    )


def _answer(
    questions: _ByModel,
    depth: int,
    n_reducers: int,
    partition: int,
    batches: Iterable[_SerializedBatch],
) -> Iterator[_KeyedStats]:
    _gc_freeze_libraries()
    reuse_freed_memory()
    key_suffix = (depth, partition % n_reducers)
    paired_batches = _pair_batches_with_requests(questions, batches)
    return _serialize_stats(
        _merge_stats(
            ((model_id, *key_suffix), windows.answer(request))
            for model_id, windows, request in paired_batches
        )
    )


def _merge(tallies: Iterable[_KeyedStats]) -> Iterator[_KeyedStats]:
    return _serialize_stats(
        _merge_stats(
            ((model_id, depth, 0), fields) for (model_id, depth, _), fields in tallies
        )
    )


def _search_splits(
    asked: list[_ByModel], settings: dict, tallies: Iterable[_KeyedStats]
) -> Iterator[tuple[int, tuple]]:
    _gc_freeze_libraries()
    reuse_freed_memory()
    stats_by_key = _merge_stats(
        (key, fields) for key, fields in tallies if key[0] in asked[-1]
    )
    for model_id in set(map(_GET_MODEL_ID, stats_by_key)):
        level = {}
        for depth, requests in enumerate(asked):
            request = _restored(*requests[model_id])
            stats = stats_by_key.pop((model_id, depth, 0))
            level = build_next_level(level, request, stats.histograms)
        extremes, moments, _, candidates = with_split_candidates(
            stats, level, request.scale, BoostSettings(**settings)
        )
        yield model_id, (
            extremes,
            moments,
            [(tuple(split), *child_totals) for split, *child_totals in candidates],
        )


def _merge_stats(tallies: Iterable[_KeyedStats]) -> dict[tuple, HistogramStats]:
    stats_by_key = {}
    for key, fields in tallies:
        stats_by_key[key] = (
            stats_by_key[key].plus(HistogramStats(*fields))
            if key in stats_by_key
            else HistogramStats(*fields)
        )
    return stats_by_key


def _serialize_stats(
    stats_by_key: dict[tuple, HistogramStats],
) -> Iterator[_KeyedStats]:
    """Yield the statistics as plain tuples, downcasting each histogram to int32 if it fits."""
    for key, (extremes, moments, histograms, _) in stats_by_key.items():
        downcast = [
            hist.astype(np.int32) if max(-hist.min(), hist.max()) < 2**31 else hist
            for hist in histograms
        ]
        yield key, (extremes, moments, downcast)


def _gc_freeze_libraries() -> None:
    """Exclude imported libraries from GC. Workers run GC after every task, which would take longer than the pass."""
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()
