"""Versioned job output with atomic commits.

A run writes its datasets into a new *snapshot* of the output folder and then publishes a manifest::

    output_dir/_manifests/00000002.json
    output_dir/00000002-5f3a9c1e/predictions/part-*.csv

Readers use the latest manifest. A run that fails partway publishes nothing, so the previous
snapshot stays current. Old snapshots are never deleted here; retention is up to the folder's owner.

Incrementally updated datasets are partitioned by ``_part``. A snapshot writes only the changed
partitions, and its manifest references earlier snapshots for the rest.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from typing import Any
from urllib.parse import urlsplit
from urllib.request import url2pathname

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    md5,
    pmod,
    row_number,
    sha2,
    struct,
    to_csv,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from lagwise.session import CONCURRENT_JOBS, with_job_group, shuffle_partition_count
from lagwise.sources import storage

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "multiLine": True,
}
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_PARQUET_OPTIONS = {"compression": "zstd"}
# Partitioned writes sort rows within each task; this many narrow rows can be sorted in memory.
_ROWS_PER_WRITER = 1_000_000


class Snapshot:
    """The named datasets and metadata published by one run."""

    def __init__(self, spark: SparkSession, root: str, manifest: dict[str, Any]):
        self.spark = spark
        self.manifest = manifest
        self.number: int = manifest["number"]
        self.notes: dict[str, Any] = manifest["notes"]
        self.datasets: dict[str, Any] = manifest["datasets"]
        self._root = root

    def path(self, name: str) -> str:
        """Return the dataset's folder in this snapshot, which excludes inherited partitions."""
        return f"{self._root}/{self.manifest['folder']}/{name}"

    def read(
        self, name: str, partition_ids: Collection[int] | None = None
    ) -> DataFrame:
        """Read a dataset, optionally pruning to ``partition_ids`` if it is partitioned by ``_part``."""
        entry = self.datasets[name]
        schema = StructType.fromJson(entry["schema"])
        paths = [self.path(name)]
        if "parts" in entry:
            folders = {
                k: v
                for k, v in entry["parts"].items()
                if partition_ids is None or int(k) in partition_ids
            }
            paths = [
                f"{self._root}/{folder}/{name}/_part={part}"
                for part, folder in folders.items()
            ]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return (
            self.spark.read.schema(schema)
            .options(**entry["options"])
            .format(entry["format"])
            .load(paths)
        )


class PendingSnapshot(Snapshot):
    """An uncommitted snapshot whose datasets are written concurrently in background threads."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        previous: Snapshot | None,
        pool: ThreadPoolExecutor,
    ):
        self.previous = previous
        version = previous.number + 1 if previous else 1
        folder = f"{version:08d}-{uuid.uuid4().hex[:8]}"
        n_buckets = previous.manifest.get("buckets") if previous else None
        manifest = {
            "number": version,
            "folder": folder,
            "buckets": n_buckets or shuffle_partition_count(spark),
        }
        super().__init__(spark, root, {**manifest, "notes": {}, "datasets": {}})
        self._pool = pool
        self._writes: dict[str, Future] = {}

    def parquet(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        self._write(name, df, "parquet", _PARQUET_OPTIONS, partition_by)

    def parquet_by_value(
        self, name: str, column: str, dfs_by_value: Mapping[str, DataFrame]
    ) -> None:
        """Write Parquet partitioned by ``column``, using one DataFrame per value to avoid sorting wide rows."""

        def write_partitions() -> None:
            for value, df in dfs_by_value.items():
                df.drop(column).write.options(**_PARQUET_OPTIONS).parquet(
                    f"{self.path(name)}/{column}={value}"
                )

        schema = next(iter(dfs_by_value.values())).schema
        self.datasets[name] = {
            "format": "parquet",
            "options": _PARQUET_OPTIONS,
            "schema": schema.jsonValue(),
        }
        self._writes[name] = self._pool.submit(
            with_job_group(self.spark, write_partitions)
        )

    def json(self, name: str, df: DataFrame) -> None:
        """Write one UTF-8 JSON record per row, omitting null fields."""
        self._write(name, df, "json", _JSON_OPTIONS)

    def csv(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        self._write(name, df, "csv", _CSV_OPTIONS, partition_by)

    def csv_per_key(
        self, name: str, df: DataFrame, key: str, order_by: Sequence[str]
    ) -> None:
        """Write CSV partitioned by ``key``, with one file per partition, sorted by ``order_by``.

        Key values and column names must not need escaping. On a mounted file system Hadoop spawns several
        processes for every file it creates, so in that case tasks write their files directly.
        """
        sorted_df = df.repartition(
            shuffle_partition_count(self.spark), key
        ).sortWithinPartitions(key, *order_by)
        snapshot_uri = urlsplit(storage.make_folder(self.spark, self.path("")))
        if snapshot_uri.scheme != "file":
            return self.csv(name, sorted_df, partition_by=[key])
        columns = df.drop(key).columns
        lines = sorted_df.select(key, to_csv(struct(*columns), _CSV_OPTIONS))
        write_partition = partial(
            _write_files,
            Path(url2pathname(snapshot_uri.path), name),
            key,
            ",".join(columns),
        )
        storage.make_folder(self.spark, self.path(name))
        self.datasets[name] = {
            "format": "csv",
            "options": _CSV_OPTIONS,
            "schema": df.schema.jsonValue(),
        }
        self._writes[name] = self._pool.submit(
            with_job_group(self.spark, lines.foreachPartition), write_partition
        )

    def csv_lines(
        self,
        name: str,
        lines: DataFrame,
        group_by: Sequence[str],
        order_by: Sequence[str] = (),
    ) -> None:
        """Write CSV rows with differing schemas, placing each ``csv_line`` under its ``csv_header``.

        Rows with the same header go to the same ``layout`` folder. Within it, rows with equal ``group_by``
        values go to the same file, sorted by ``order_by``. Empty input produces no files.
        """
        n_partitions = shuffle_partition_count(self.spark)
        order_by = [*group_by, *order_by]
        part = pmod(F.hash(*group_by), n_partitions)
        df = lines.withColumns(
            {"layout": md5("csv_header"), "part": part}
        ).repartitionById(n_partitions, "part")
        # Each task handles exactly one partition and writes one file per layout.
        file_window = Window.partitionBy("layout", "part").orderBy(*order_by)
        header = when(row_number().over(file_window) == 1, col("csv_header"))
        text_df = df.withColumn("value", concat_ws("\n", header, "csv_line"))
        sorted_df = text_df.sortWithinPartitions("layout", "part", *order_by)
        self._write(name, sorted_df.select("value", "layout"), "text", {}, ["layout"])

    def keep(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet dataset and read it back to avoid recomputing it downstream."""
        self.parquet(name, df, partition_by)
        return self.read(name)

    def replace_records(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        replaced: DataFrame | None = None,
        part: Column | None = None,
        form: str = "parquet",
        is_dealt: bool = False,
    ) -> None:
        """Upsert ``df``, replacing the stored rows whose keys occur in ``replaced`` (default: ``df``).

        ``part`` is an integer partition ID derived from the keys, by default :meth:`key_bucket`. Only changed
        partitions are rewritten. On a rerun ``df`` is evaluated several times, so it should be cheap to compute.
        Set ``is_dealt`` if ``df`` was repartitioned by :meth:`deal`, to skip the shuffle on the initial write.
        """
        base = (
            self.previous if self.previous and name in self.previous.datasets else None
        )
        part = self.key_bucket(keys) if part is None else part
        if base is None:
            return self.write_parts(name, df, part, form=form, is_dealt=is_dealt)
        upsert_keys = (df if replaced is None else replaced).select(*keys)
        matched_df = base.read(name, distinct_partitions(upsert_keys, part)).join(
            upsert_keys, list(keys), "left_semi"
        )
        changed_ids = _find_changed_partitions(df, matched_df.select(*df.columns), part)
        retained_df = base.read(name, changed_ids).join(
            upsert_keys, list(keys), "left_anti"
        )
        self.write_parts(
            name,
            df.filter(part.isin(changed_ids)).unionByName(retained_df),
            part,
            base,
            changed_ids,
            form,
        )

    def write_parts(
        self,
        name: str,
        df: DataFrame,
        part: Column,
        base: Snapshot | None = None,
        rewritten_ids: Collection[int] = (),
        form: str = "parquet",
        is_dealt: bool = False,
    ) -> None:
        """Write whole partitions of a dataset and inherit those of ``base`` that are not in ``rewritten_ids``."""
        with_part_df = df.withColumn("_part", part)
        output_df = (
            with_part_df if is_dealt else with_part_df.hint("rebalance", "_part")
        )
        self._write(
            name,
            output_df,
            form,
            _JSON_OPTIONS if form == "json" else _PARQUET_OPTIONS,
            ["_part"],
        )
        base_folders = base.datasets[name]["parts"] if base else {}
        inherited = {
            part_id: folder
            for part_id, folder in base_folders.items()
            if int(part_id) not in rewritten_ids
        }
        self.datasets[name] |= {"schema": df.schema.jsonValue(), "parts": inherited}

    def key_bucket(self, keys: Sequence[str]) -> Column:
        """Return the hash bucket of ``keys``. The first snapshot's shuffle partition count fixes the bucket count."""
        return pmod(xxhash64(*keys), self.manifest["buckets"])

    def deal(self, df: DataFrame, keys: Sequence[str], n_written: int) -> DataFrame:
        """Repartition so each partition holds one :meth:`key_bucket`, sized for about ``n_written`` total rows."""
        n_buckets = self.manifest["buckets"]
        writers_per_bucket = n_written // (n_buckets * _ROWS_PER_WRITER) + 1
        writer_id = self.key_bucket(keys) * writers_per_bucket + pmod(
            F.hash(*keys), writers_per_bucket
        )
        return df.repartitionById(n_buckets * writers_per_bucket, writer_id.cast("int"))

    def read(
        self, name: str, partition_ids: Collection[int] | None = None
    ) -> DataFrame:
        self._await(name)
        return super().read(name, partition_ids)

    def finish(self) -> None:
        """Wait for all writes, raising the first error encountered."""
        for name in self._writes:
            self._await(name)

    def _await(self, name: str) -> None:
        self._writes[name].result()
        if "parts" in self.datasets[name]:
            written = [
                child
                for child in storage.list_names(self.spark, self.path(name))
                if child.startswith("_part=")
            ]
            self.datasets[name]["parts"] |= {
                child.removeprefix("_part="): self.manifest["folder"]
                for child in written
            }

    def _write(
        self,
        name: str,
        df: DataFrame,
        form: str,
        options: dict,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.datasets[name] = {
            "format": form,
            "options": options,
            "schema": df.schema.jsonValue(),
        }
        writer = df.write.format(form).options(**options).partitionBy(*partition_by)
        self._writes[name] = self._pool.submit(
            with_job_group(self.spark, writer.save), self.path(name)
        )


class OutputFolder:
    """A folder of versioned snapshots. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = (
            str(path).rstrip("/")
            if path
            else storage.unique_folder_path(spark, "output")
        )
        self._known: list[int] = []

    def child(self, name: str) -> OutputFolder:
        return OutputFolder(self.spark, f"{self.path}/{name}")

    @contextmanager
    def publish(self) -> Iterator[PendingSnapshot]:
        """Yield a new snapshot and commit it only if the block and all writes succeed."""
        with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
            draft = PendingSnapshot(self.spark, self.path, self.latest(), pool)
            yield draft
            draft.finish()
        storage.create_text_atomically(
            self.spark,
            self._manifest(draft.number),
            json.dumps(draft.manifest, indent=2),
        )

    def editions(self) -> Iterator[Snapshot]:
        """Yield the published snapshots, newest first."""
        for version in reversed(self._numbers()):
            manifest = json.loads(
                storage.read_text(self.spark, self._manifest(version))
            )
            yield Snapshot(self.spark, self.path, manifest)

    def latest(self) -> Snapshot | None:
        return next(self.editions(), None)

    def current(self) -> Snapshot:
        """Return the latest snapshot, or raise ``FileNotFoundError`` if none has been published."""
        snapshot = self.latest()
        if snapshot is None:
            raise FileNotFoundError(f"Nothing has been published in {self.path}")
        return snapshot

    def _numbers(self) -> list[int]:
        """Return the published versions. They are consecutive, so the folder is listed only once."""
        if not self._known:
            names = storage.list_names(self.spark, f"{self.path}/_manifests")
            self._known = [
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            ]
        while self._known and storage.exists(
            self.spark, self._manifest(self._known[-1] + 1)
        ):
            self._known.append(self._known[-1] + 1)
        return self._known

    def _manifest(self, version: int) -> str:
        return f"{self.path}/_manifests/{version:08d}.json"


def distinct_partitions(df: DataFrame, part: Column) -> set[int]:
    """Collect the distinct partition IDs of ``df``. The result is small: one ID per partition folder."""
    return {part_id for (part_id,) in df.select(part).distinct().collect()}


def _write_files(folder: Path, key: str, header: str, lines: Iterable[Row]) -> None:
    """Write one CSV file per key value, renaming it when complete so that task retries are idempotent."""
    for value, group in groupby(lines, itemgetter(0)):
        temp_path = folder / f"{key}={value}" / f".{uuid.uuid4().hex}.draft"
        temp_path.parent.mkdir(exist_ok=True)
        with temp_path.open("w", encoding="utf-8", newline="") as file:
            file.write(f"{header}\n")
            file.writelines(f"{line}\n" for _, line in group)
        temp_path.replace(temp_path.with_name("part-00000.csv"))


def _find_changed_partitions(
    new_df: DataFrame, old_df: DataFrame, part: Column
) -> set[int]:
    digest = sha2(to_json(struct("*"), _JSON_OPTIONS), 256)
    new_digests, old_digests = (
        df.select(part.alias("part"), digest.alias("digest"), lit(sign).alias("sign"))
        for df, sign in ((new_df, 1), (old_df, -1))
    )
    count_diffs = (
        new_digests.union(old_digests)
        .groupBy("part", "digest")
        .agg(F.sum("sign").alias("surplus"))
    )
    return distinct_partitions(count_diffs.filter("surplus != 0"), col("part"))
