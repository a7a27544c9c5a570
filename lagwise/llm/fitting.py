"""Shared classifier training utilities: bounded sampling of labelled documents and an L-BFGS optimiser."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from lagwise.llm.corpus import broadcast_if_small, select_texts_with_id
from lagwise.sources.storage import materialize

SAMPLE_ROWS = 20_000


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``text`` for at most ``max_rows`` documents, sampled by id hash.

    Labels other than 0 and 1 are ignored, as are documents with conflicting labels. Rows with the same id
    are deduplicated by keeping the lexicographically smallest text.
    """
    label = col(label_col).cast("int")
    valid_labels = labels.filter(label.isin(0, 1)).groupBy(
        col("doc_id").cast("long").alias("doc_id")
    )
    valid_labels = valid_labels.agg(
        F.min(label).alias("label"), F.max(label).alias("highest")
    ).filter("label = highest")
    matched_labels = valid_labels.drop("highest").join(
        select_texts_with_id(docs).select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = broadcast_if_small(
        materialize(matched_labels.orderBy(xxhash64("doc_id")).limit(max_rows)), 64
    )
    labelled_docs = select_texts_with_id(docs).join(sampled_labels, "doc_id")
    repartitioned = labelled_docs.repartition(
        docs.sparkSession.sparkContext.defaultParallelism, "doc_id"
    )
    return repartitioned.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    max_iter: int = 150,
) -> np.ndarray:
    """Minimise a smooth convex function with L-BFGS. ``objective`` must return its value and gradient."""
    params, (loss, gradient), history = (
        initial_params,
        objective(initial_params),
        deque(maxlen=10),
    )
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(gradient, history)
        if -step @ gradient <= 1e-7 * max(1.0, abs(loss)):
            break
        while (trial := objective(params + step))[0] > loss + 1e-4 * step @ gradient:
            step = step / 2
        if step @ (grad_delta := trial[1] - gradient) > 0:
            history.append((step, grad_delta))
        params, (loss, gradient) = params + step, trial
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the L-BFGS two-loop recursion."""
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
