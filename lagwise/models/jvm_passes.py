"""JVM implementation of the training passes in :mod:`lagwise.models.passes`.

Tasks run the Java functions in ``java/Passes.java``. They read the cached windows directly in the executor JVM,
which avoids transferring them to a Python worker on every pass. Results are bit-identical to the NumPy version.
"""

from __future__ import annotations

import math
from itertools import chain

import numpy as np
from py4j.java_gateway import JavaObject
from pyspark import RDD, StorageLevel

from lagwise.models.boosting import Learner
from lagwise.models.compiled import new_java_object
from lagwise.models.histograms import (
    HistogramRequest,
    QuantizationScale,
    HistogramStats,
    LagWindows,
)
from lagwise.models.splitting import build_split_candidate
from lagwise.settings import BoostSettings

# Requests include completed trees, needed for lost or spilled windows, until this many have accumulated.
_STEPS_PER_SUBTRACTION = 12
_NO_SCALE = QuantizationScale(math.nan, math.nan, False)

# Per-model response layout: the totals, with each moment split into high and low halves, followed by the best splits.
_TOTALS_DTYPE = np.dtype(
    [("model", "<i8"), ("extremes", "<f8", 4), ("moments", "<i8", (4, 2, 2))]
)
_SPLIT_DTYPE = np.dtype(
    [
        ("where", "<i4, <i4, <i4, ?"),
        ("score", "<f8"),
        ("left", "<i8", 3),
        ("totals", "<i8", 3),
    ]
)


def boost_in_jvm(
    batches: RDD,
    n_models: int,
    settings: BoostSettings,
    n_reducers: int,
    n_search_tasks: int,
    storage_level: StorageLevel,
) -> list[Learner]:
    """Train all models together. Batches are cached, and losing an executor only requires recomputing its batches."""
    sc = batches.context
    passes = new_java_object(sc, "Passes")
    split_params = (int(settings.min_samples_leaf), float(settings.l2_regularization))
    learners = [Learner(settings) for _ in range(n_models)]
    n_subtracted = [0] * n_models
    cached_rdds: list[JavaObject] = []

    def cache(java_rdd: JavaObject) -> None:
        RDD(java_rdd, sc).persist(storage_level)
        cached_rdds.append(java_rdd)

    def get_pending_requests() -> dict[int, HistogramRequest]:
        return {
            model_id: learner.question
            for model_id, learner in enumerate(learners)
            if learner.question
        }

    def grow_trees(requests: dict[int, HistogramRequest]) -> None:
        """Grow one tree per model. The split search is stateless because it rereads earlier levels' shuffle output."""
        requests_by_level, levels_rdd = [], None
        while requests:
            requests_by_level.append(_serialize_requests(requests, n_subtracted))
            new_level_rdd = passes.answer(
                cached_rdds[-1],
                requests_by_level[-1],
                len(requests_by_level) - 1,
                n_reducers,
                n_search_tasks,
            )
            levels_rdd = (
                new_level_rdd if levels_rdd is None else levels_rdd.union(new_level_rdd)
            )
            responses = passes.search(
                levels_rdd, requests_by_level, *split_params
            ).collect()
            results = dict(
                _parse_response(responses.get(i), requests, settings)
                for i in range(responses.size())
            )
            while len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist(False)
            for model_id in requests:
                learners[model_id].hear(results.get(model_id, HistogramStats()))
            requests = {
                model_id: request
                for model_id, request in get_pending_requests().items()
                if request.splits
            }
        # Histogram shuffle files would otherwise stay on disk until driver GC. Cleanup stops at the cached windows.
        levels_rdd.rdd().cleanShuffleDependencies(False)

    try:
        cache(passes.unpack(batches.map(_serialize_batch)._to_java_object_rdd()))
        while requests := get_pending_requests():
            if any(
                len(req.steps) - n_subtracted[model_id] >= _STEPS_PER_SUBTRACTION
                for model_id, req in requests.items()
            ):
                cache(
                    passes.subtract(
                        cached_rdds[-1], _serialize_requests(requests, n_subtracted)
                    )
                )
                for model_id, request in requests.items():
                    n_subtracted[model_id] = len(request.steps)
            grow_trees(requests)
    finally:
        for cached_rdd in cached_rdds:
            cached_rdd.unpersist(False)
    return learners


def _serialize_batch(batch: tuple[int, LagWindows]) -> tuple:
    model_id, (codes, residuals, weights, held_out, n_bins) = batch
    arrays = map(
        np.asarray, (codes, residuals, weights, held_out), ("u1", "<f8", "<f8", "?")
    )
    return (
        int(model_id),
        *(array.tobytes() for array in arrays),
        codes.shape[1],
        int(n_bins),
    )


def _serialize_requests(
    requests: dict[int, HistogramRequest], n_subtracted: list[int]
) -> bytes:
    """Serialize requests for ``java/Question.java``, omitting steps already subtracted from the cached residuals."""
    payload = [len(n_subtracted)]
    for model_id, (steps, scale, current_splits, leaves) in requests.items():
        steps = steps[n_subtracted[model_id] :]
        payload += [model_id, *(scale or _NO_SCALE), len(leaves), *leaves, len(steps)]
        for splits, values in [*steps, (current_splits, np.empty(0))]:
            payload += [
                len(splits),
                *chain.from_iterable(split[:4] for split in splits),
                len(values),
                *values.tolist(),
            ]
    return np.array(payload, "<f8").tobytes()


def _parse_response(
    response: bytes, requests: dict[int, HistogramRequest], settings: BoostSettings
) -> tuple[int, HistogramStats]:
    """Parse a JVM response into a model ID and the statistics for that model's request."""
    ((model_id, extremes, moment_halves),) = np.frombuffer(
        response, _TOTALS_DTYPE, 1
    ).tolist()
    scale = requests[model_id].scale or _NO_SCALE
    moment_halves = moment_halves.astype(object)
    layers = slice(2 + scale.is_weighted)
    candidates = (
        build_split_candidate(
            split_fields, score, left[layers], totals[layers].tolist(), scale, settings
        )
        for split_fields, score, left, totals in np.frombuffer(
            response[_TOTALS_DTYPE.itemsize :], _SPLIT_DTYPE
        ).tolist()
    )
    return model_id, HistogramStats(
        extremes,
        (moment_halves[..., 0] << 32) + moment_halves[..., 1],
        (),
        list(filter(None, candidates)),
    )
