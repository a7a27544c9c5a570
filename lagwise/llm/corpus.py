"""Projections of the documents table shared by all operators, and size-aware join helpers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    transform,
)

from lagwise.sources.storage import materialize

MAX_BROADCAST_BYTES = 16 << 20


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and sanitized ``text`` to avoid name collisions with an operator's own columns."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitized_text().alias("text")
    )


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Apply :func:`select_texts` and drop rows with a null ``doc_id``, for operators that key documents by id."""
    return select_texts(docs).filter(col("doc_id").isNotNull())


def broadcast_if_small(
    materialized_df: DataFrame, row_bytes: Column | int
) -> DataFrame:
    """Add a broadcast hint if a materialized DataFrame is small enough; otherwise leave it for a shuffle join."""
    total_bytes = materialized_df.agg(F.sum(lit(row_bytes))).first()[0] or 0
    return (
        broadcast(materialized_df)
        if total_bytes <= MAX_BROADCAST_BYTES
        else materialized_df
    )


def exclude_documents(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``rejected_df``, preserving all columns."""
    rejected_ids = broadcast_if_small(materialize(rejected_df.select("doc_id")), 16)
    return docs.join(
        rejected_ids, docs["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it inside a lambda."""
    return transform(array(value), lambda x: body(x))[0]
