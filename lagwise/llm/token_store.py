"""Token ids in raw binary shards, with a minimal perfect hash index for constant-time lookup by document.

A store is a directory containing:

* ``shard-*.bin``: raw little-endian token ids, 16-bit if the vocabulary fits and 32-bit otherwise.
  When the shards are read in manifest order, documents are sorted by ascending ``doc_id``.
* ``index-*.bin``: one file per hash bucket, holding the perfect hash words followed by one
  ``INDEX_ENTRY_DTYPE`` record per slot.
* ``manifest.json``: the token id dtype and the committed files. It is written last and lists only files from
  task attempts that Spark accepted, so orphaned files from a lost executor are never read.

Each index entry stores the full XXH64 fingerprint of its key. XXH64 is a bijection on 64-bit keys, so looking
up a missing key never gives a false positive.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from tokenizers import Tokenizer

from lagwise.llm import perfect_hash
from lagwise.llm.arrays import (
    arrow_schema,
    balanced_row_ranges,
    split_batches_by_bytes,
    lengths_to_offsets,
    pack,
    run_start_mask,
    run_offsets,
)
from lagwise.llm.corpus import select_texts_with_id
from lagwise.llm.segments import SegmentEncoder, TokenizerFile
from lagwise.llm.task_files import TaskFolder
from lagwise.session import shuffle_partition_count
from lagwise.sources.storage import (
    create_text_atomically,
    exists,
    materialize,
    read_text,
)

INDEX_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<i8"), ("shard", "<i4"), ("offset", "<i8"), ("n_tokens", "<u4")]
)
KEYS_PER_BUCKET = 1 << 18
_IDS_PER_READ = 1 << 20
_SPARK_HASH_SEED = 42


@dataclass(frozen=True)
class Manifest:
    """The token id dtype and the committed files of a store.

    ``shards`` holds ``(file, global token offset)`` and ``buckets`` holds ``(file, words per level)``, indexed
    by shard and bucket number. An empty shard or bucket has no file.
    """

    id_type: str
    shards: list
    buckets: list


@dataclass(frozen=True)
class TokenStore:
    folder: TaskFolder
    manifest: Manifest

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        location: str,
        tokenizer: TokenizerFile,
        end_id: int,
        bucket_keys: int = KEYS_PER_BUCKET,
    ) -> TokenStore:
        """Tokenize each text, append ``end_id`` and write the token ids to a new store at ``location``.

        Writes one shard per shuffle partition and one index file per ``bucket_keys`` documents. The texts are
        shuffled once, to range-partition them by ``doc_id``; only one row per file is collected to the driver.

        A null or empty text is stored as just ``end_id``, and long texts are not truncated. Rows with a null id
        are dropped, and duplicate ids keep the text that sorts first. Other columns are ignored, and empty
        input produces an empty store. An existing store is never overwritten.
        """
        spark = docs.sparkSession
        if exists(spark, f"{location}/manifest.json"):
            raise FileExistsError(f"There is a token store at {location} already")
        max_token_id = max(
            end_id, *Tokenizer.from_str(tokenizer.text).get_vocab().values()
        )
        folder = TaskFolder.make(spark, location)
        id_type = "<u2" if max_token_id < 1 << 16 else "<u4"
        entries = materialize(
            _write_shards(
                docs, folder, tokenizer.library_encoder(spark), end_id, id_type
            )
        )

        totals = entries.groupBy("shard", "file").agg(
            F.sum("n_tokens").alias("ids"), F.count("*").alias("docs")
        )
        totals_by_shard = {row.shard: row for row in totals.collect()}
        rows = [
            totals_by_shard.get(shard)
            for shard in range(max(totals_by_shard, default=-1) + 1)
        ]
        starts = accumulate((row.ids if row else 0 for row in rows), initial=0)
        shards = [(row and row.file, start) for row, start in zip(rows, starts)]
        n_buckets = sum(row.docs for row in totals_by_shard.values()) // bucket_keys + 1
        manifest = Manifest(id_type, shards, _write_index(entries, folder, n_buckets))
        create_text_atomically(
            spark, f"{location}/manifest.json", json.dumps(asdict(manifest))
        )
        return cls(folder, manifest)

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> TokenStore:
        manifest = Manifest(**json.loads(read_text(spark, f"{location}/manifest.json")))
        return cls(TaskFolder.make(spark, location), manifest)

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return the token ids of one document, or None if it is not in the store.

        Intended for data loaders: it makes a few small reads and does not run a Spark job.
        """
        key = np.array(
            [
                xxhash.xxh64_intdigest(
                    np.array(doc_id, "<i8").tobytes(), _SPARK_HASH_SEED
                )
            ],
            np.uint64,
        )
        fingerprint = int(key.view(np.int64)[0])
        file_name, levels = self.manifest.buckets[
            fingerprint % len(self.manifest.buckets)
        ]
        if not file_name:
            return None
        with self.folder.open(file_name) as index_file:
            (slot,) = perfect_hash.slots(
                key,
                levels,
                lambda indices: _read_array(
                    index_file, perfect_hash.WORD_DTYPE, indices[0], 1
                ),
            )
            (entry,) = _read_array(
                index_file,
                INDEX_ENTRY_DTYPE,
                max(slot, 0),
                1,
                skip=sum(levels) * perfect_hash.WORD_DTYPE.itemsize,
            )
        if entry["fingerprint"] != fingerprint:
            return None
        with self.folder.open(self.manifest.shards[entry["shard"]][0]) as shard_file:
            return _read_array(
                shard_file, self.manifest.id_type, entry["offset"], entry["n_tokens"]
            )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each distinct stored ``doc_id`` in ``keys``.

        ``start`` is the document's global token offset; ``ids`` holds little-endian unsigned 32-bit integers.
        """
        schema_ddl = "doc_id long, start long, n_tokens long, ids binary"
        schema = arrow_schema(keys, schema_ddl)

        def read_payloads(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, stop in pairwise(run_offsets(batch["shard"].to_numpy())):
                    for payload in self._payloads(batch.slice(start, stop - start)):
                        yield pa.record_batch(payload, schema=schema)

        locations = self._locate(keys).repartition(
            shuffle_partition_count(keys.sparkSession), "shard"
        )
        return locations.sortWithinPartitions("shard", "offset").mapInArrow(
            read_payloads, schema_ddl
        )

    def _locate(self, keys: DataFrame) -> DataFrame:
        schema_ddl = "doc_id long, shard int, offset long, n_tokens long"
        schema = arrow_schema(keys, schema_ddl)

        def probe_index(requested: pa.Table) -> pa.Table:
            file_name, levels = self.manifest.buckets[requested["bucket"][0].as_py()]
            if not file_name:
                return schema.empty_table()
            with self.folder.open(file_name) as index_file:
                content = index_file.read()
            words = np.frombuffer(content, perfect_hash.WORD_DTYPE, sum(levels))
            fingerprints, row_indices = np.unique(
                requested["fingerprint"].to_numpy(), return_index=True
            )
            slots = perfect_hash.slots(fingerprints.view(np.uint64), levels, words.take)
            entries = np.frombuffer(content, INDEX_ENTRY_DTYPE, offset=words.nbytes)[
                slots
            ]
            is_match = entries["fingerprint"] == fingerprints
            location_columns = [entries[field][is_match] for field in schema.names[1:]]
            return pa.table(
                [requested["doc_id"].take(row_indices[is_match]), *location_columns],
                schema=schema,
            )

        doc_ids = keys.select(col("doc_id").cast("long").alias("doc_id")).dropna()
        return (
            _with_hash_bucket(doc_ids, len(self.manifest.buckets))
            .groupBy("bucket")
            .applyInArrow(probe_index, schema_ddl)
        )

    def _payloads(self, locations: pa.RecordBatch) -> Iterator[list]:
        """Read the documents at sorted ``locations`` in one shard, coalescing adjacent ones into a single read."""
        file_name, shard_start = self.manifest.shards[locations["shard"][0].as_py()]
        with self.folder.open(file_name) as shard_file:
            for row_start, row_stop in balanced_row_ranges(
                lengths_to_offsets(locations["n_tokens"].to_numpy()), _IDS_PER_READ
            ):
                doc_ids, _, starts, lengths = (
                    column.to_numpy()
                    for column in locations[row_start:row_stop].columns
                )
                offsets = lengths_to_offsets(lengths)
                runs = [
                    _read_array(
                        shard_file,
                        self.manifest.id_type,
                        starts[run_start],
                        offsets[run_stop] - offsets[run_start],
                    )
                    for run_start, run_stop in pairwise(
                        run_offsets(starts - offsets[:-1])
                    )
                ]
                yield [
                    doc_ids,
                    shard_start + starts,
                    lengths,
                    pack(np.concatenate(runs, dtype="<u4"), offsets),
                ]


def _read_array(
    file: pa.NativeFile, dtype, start: int, count: int, skip: int = 0
) -> np.ndarray:
    itemsize = np.dtype(dtype).itemsize
    return np.frombuffer(
        file.read_at(int(count) * itemsize, skip + int(start) * itemsize), dtype
    )


def _with_hash_bucket(df: DataFrame, n_buckets: int) -> DataFrame:
    fingerprint = xxhash64("doc_id")
    return df.withColumns(
        {"fingerprint": fingerprint, "bucket": pmod(fingerprint, lit(n_buckets))}
    )


def _write_shards(
    docs: DataFrame,
    folder: TaskFolder,
    get_encoder: Callable[[], SegmentEncoder],
    end_id: int,
    id_type: str,
) -> DataFrame:
    """Write one shard per ``doc_id`` range partition and return the location of each document."""
    schema_ddl = "doc_id long, shard int, file string, offset long, n_tokens long"
    schema = arrow_schema(docs, schema_ddl)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        stream = None
        tokens_written = 0
        for batch in _deduplicate_sorted_batches(split_batches_by_bytes(batches)):
            if stream is None:
                file_name, stream = folder.create(f"shard-{shard:06d}")
            token_ids, offsets = get_encoder().ids(batch["text"])
            stream.write(np.insert(token_ids.astype(id_type), offsets[1:], end_id))
            shard_offsets = tokens_written + offsets + np.arange(len(offsets))
            tokens_written = shard_offsets[-1]
            constant_columns = [
                pa.repeat(shard, len(batch)),
                pa.repeat(file_name, len(batch)),
            ]
            yield pa.record_batch(
                [
                    batch["doc_id"],
                    *constant_columns,
                    shard_offsets[:-1],
                    np.diff(shard_offsets),
                ],
                schema=schema,
            )
        if stream is not None:
            stream.close()

    partitioned = select_texts_with_id(docs).repartitionByRange(
        shuffle_partition_count(docs.sparkSession), "doc_id"
    )
    return partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
        write_partition, schema_ddl
    )


def _deduplicate_sorted_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    previous_id = None
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        is_first = run_start_mask(doc_ids)
        is_first[0], previous_id = doc_ids[0] != previous_id, doc_ids[-1]
        yield batch if is_first.all() else batch.filter(is_first)


def _write_index(entries: DataFrame, folder: TaskFolder, n_buckets: int) -> list:
    """Write one index file per non-empty hash bucket and return the bucket list for the manifest."""
    schema_ddl = "bucket long, file string, levels array<long>"
    schema = arrow_schema(entries, schema_ddl)

    def write_bucket(rows: pa.Table) -> pa.Table:
        bucket = rows["bucket"][0].as_py()
        keys = rows["fingerprint"].to_numpy().view(np.uint64)
        levels, words = perfect_hash.build_perfect_hash(keys)
        slots = perfect_hash.slots(keys, levels, words.take)
        table = np.zeros(len(keys), INDEX_ENTRY_DTYPE)
        for field in INDEX_ENTRY_DTYPE.names:
            table[field][slots] = rows[field].to_numpy()
        file_name, stream = folder.create(f"index-{bucket:06d}")
        with stream:
            stream.write(words.tobytes() + table.tobytes())
        return pa.table([[bucket], [file_name], [levels]], schema=schema)

    buckets = (
        _with_hash_bucket(entries, n_buckets)
        .select("bucket", *INDEX_ENTRY_DTYPE.names)
        .groupBy("bucket")
    )
    index_files = {
        row.bucket: (row.file, row.levels)
        for row in buckets.applyInArrow(write_bucket, schema_ddl).collect()
    }
    return [index_files.get(bucket, (None, [])) for bucket in range(n_buckets)]
