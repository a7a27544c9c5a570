"""Corpus-wide frequency counts for each document's keys, without creating a Spark row per key.

Documents are hash-partitioned into blocks of a few megabytes. Each block pre-aggregates its keys and sends
one packed request to each hash bucket, with one entry per distinct key. Each bucket sums the counts and
responds to every request in the same key order. Even a hot key therefore costs only one entry per block.

Buckets identify keys by a 32-bit fingerprint. Colliding keys are counted together, consistently across
blocks, so collisions never cause an undercount.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple, Protocol, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from lagwise.llm.arrays import (
    arrow_schema,
    lengths_to_offsets,
    pack,
    run_offsets,
    scale_hashes_to_range,
    unpack,
)
from lagwise.llm.corpus import select_texts_with_id
from lagwise.session import shuffle_partition_count

BLOCK_BYTES = 4 << 20
_ROW_BYTES = 32
_BLOCKS_PER_TASK = 16
_MAX_BLOCK_FREQUENCY = np.iinfo(np.uint16).max
_MAX_CORPUS_FREQUENCY = np.iinfo(np.uint32).max


class BlockKeys(Protocol):
    """A block's uniformly distributed 64-bit ``keys`` and the index of each key's source row in the block."""

    keys: np.ndarray
    rows: np.ndarray


class KeyCounts(NamedTuple):
    """Corpus-wide ``total`` for each key. Duplicate keys that first occur in the same row share an ``origin``."""

    total: np.ndarray
    origin: np.ndarray


Extracted = TypeVar("Extracted", bound=BlockKeys)


@dataclass(frozen=True)
class DocumentBlocks:
    """Documents partitioned into ``count`` blocks. All steps of a query reuse the same shuffle output.

    Block membership and row order depend only on the data, so task retries are deterministic.
    """

    rows: DataFrame
    count: int
    width: int

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DocumentBlocks:
        spark = docs.sparkSession
        texts_df = select_texts_with_id(docs)
        total_bytes = (
            texts_df.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 0
        )
        n_blocks = max(
            total_bytes // block_bytes + 1, 2 * spark.sparkContext.defaultParallelism
        )
        n_partitions = max(
            min(shuffle_partition_count(spark), 2 * n_blocks),
            n_blocks // _BLOCKS_PER_TASK,
        )
        block_id = pmod(xxhash64("doc_id"), lit(n_blocks))
        return cls(
            texts_df.withColumn("block", block_id).repartition(n_partitions, "block"),
            n_blocks,
            n_partitions,
        )

    def by_bucket(
        self,
        requests: DataFrame,
        bucket_fn: Callable[[pa.Table], list],
        schema_ddl: str,
    ) -> DataFrame:
        """Group requests by ``bucket`` and apply ``bucket_fn``, which returns the ``schema_ddl`` columns."""
        schema = arrow_schema(requests, schema_ddl)
        buckets = requests.repartition(self.width, "bucket").groupBy("bucket")
        return buckets.applyInArrow(
            lambda group: pa.table(bucket_fn(group), schema=schema), schema_ddl
        )

    def with_answers(
        self,
        responses: DataFrame,
        block_fn: Callable[[pa.Table, pa.Table], list],
        schema_ddl: str,
    ) -> DataFrame:
        """Cogroup documents and responses by ``block`` and apply ``block_fn``, which returns the ``schema_ddl`` columns."""
        schema = arrow_schema(responses, schema_ddl)
        cogrouped = self.rows.groupBy("block").cogroup(
            responses.repartition(self.width, "block").groupBy("block")
        )
        return cogrouped.applyInArrow(
            lambda block, group: pa.table(
                block_fn(_sort_block(block), group), schema=schema
            ),
            schema_ddl,
        )

    def with_counts(
        self,
        extract_keys: Callable[[pa.ChunkedArray], Extracted],
        block_fn: Callable[[pa.Table, Extracted, KeyCounts], list],
        schema_ddl: str,
        origins: bool = False,
    ) -> DataFrame:
        """Count the keys from ``extract_keys`` across the corpus, then apply ``block_fn`` to each block and its counts.

        ``extract_keys`` runs twice per block, which is cheaper than materializing the keys between passes.
        """
        n_buckets = self.count
        request_ddl = "bucket long, sender long, fingerprints binary, counts binary, holders binary"
        schema = arrow_schema(self.rows, request_ddl)

        def build_requests(block: pa.Table) -> pa.Table:
            block_keys = extract_keys(_sort_block(block)["text"])
            return pa.table(
                _build_count_requests(
                    block_keys, block["block"][0], n_buckets, origins
                ),
                schema=schema,
            )

        def process_responses(block: pa.Table, responses: pa.Table) -> list:
            block_keys = extract_keys(block["text"])
            return block_fn(
                block,
                block_keys,
                _parse_count_responses(
                    block_keys.keys, responses.sort_by("sender"), origins
                ),
            )

        requests = self.rows.groupBy("block").applyInArrow(build_requests, request_ddl)
        responses = self.by_bucket(
            requests,
            _aggregate_counts,
            "block long, sender long, totals binary, origins binary",
        )
        return self.with_answers(responses, process_responses, schema_ddl)


def _sort_block(block: pa.Table) -> pa.Table:
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _build_count_requests(
    block_keys: BlockKeys, block_id: pa.Scalar, n_buckets: int, origins: bool
) -> list:
    order = np.argsort(block_keys.keys)
    key_offsets = run_offsets(block_keys.keys[order])
    keys = block_keys.keys[order[key_offsets[:-1]]]
    buckets = scale_hashes_to_range(keys, n_buckets)
    offsets = run_offsets(buckets)
    counts = np.minimum(np.diff(key_offsets), _MAX_BLOCK_FREQUENCY).astype(np.uint16)
    if origins:
        first_rows = pack(
            np.minimum.reduceat(block_keys.rows[order], key_offsets[:-1]).astype(
                np.uint16
            ),
            offsets,
        )
    else:
        first_rows = pa.repeat(b"", len(offsets) - 1)
    senders = pa.repeat(block_id, len(offsets) - 1)
    return [
        buckets[offsets[:-1]],
        senders,
        pack(keys.astype(np.uint32), offsets),
        pack(counts, offsets),
        first_rows,
    ]


def _aggregate_counts(questions: pa.Table) -> list:
    fingerprints, offsets = unpack(questions["fingerprints"], np.uint32)
    unique_fingerprints, inverse = np.unique(fingerprints, return_inverse=True)
    totals = np.bincount(inverse, unpack(questions["counts"], np.uint16)[0])
    totals = np.minimum(totals, _MAX_CORPUS_FREQUENCY).astype(np.uint32)[inverse]
    first_rows = unpack(questions["holders"], np.uint16)[0]
    origins = pa.repeat(b"", len(questions))
    if len(first_rows):
        origin_ids = np.full(len(unique_fingerprints), np.iinfo(np.int64).max)
        np.minimum.at(
            origin_ids,
            inverse,
            np.repeat(questions["sender"].to_numpy() << 16, np.diff(offsets))
            | first_rows,
        )
        origins = pack(
            origin_ids[inverse[totals > 1]], lengths_to_offsets(totals > 1)[offsets]
        )
    return [questions["sender"], questions["bucket"], pack(totals, offsets), origins]


def _parse_count_responses(
    keys: np.ndarray, responses: pa.Table, origins: bool
) -> KeyCounts:
    inverse = np.unique(keys, return_inverse=True)[1]
    totals = unpack(responses["totals"], np.uint32)[0]
    origin_ids = np.full(len(totals), -1)
    if origins:
        origin_ids[totals > 1] = unpack(responses["origins"], np.int64)[0]
    return KeyCounts(totals[inverse], origin_ids[inverse])
