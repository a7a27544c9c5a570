"""A merge-on-read table whose upserts write only the changed rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from lagwise.operators.versions import get_latest_versions
from lagwise.session import union_all
from lagwise.sources.outputs import (
    PendingSnapshot,
    Snapshot,
    OutputFolder,
    distinct_partitions,
)

CHANGES_PER_SNAPSHOT = 16


class KeyedTable:
    """A table with one row per key, stored as Parquet change sets that are merged on read.

    Each upsert publishes a table version containing its ``changes``. Every 16th version also compacts the
    accumulated changes into the ``snapshot`` dataset, so a read opens at most 16 versions. That dataset is
    partitioned, and only changed partitions are rewritten. ``part`` is an integer partition expression that must
    be the same for all versions of a row, such as its day; it defaults to a bucket of the keys. Set ``compacts``
    to False for tables that are only read batch by batch.

    Each upsert must contain one row per key. ``combine`` reduces rows from multiple upserts to one per key
    and must not depend on how they are batched. The default is last-write-wins.
    """

    def __init__(
        self,
        folder: OutputFolder,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame] | None = None,
        part: Column | None = None,
        compacts: bool = True,
    ):
        self.folder = folder
        self.keys = list(keys)
        self._combine = combine
        self._part = part
        self._compacts = compacts

    def last_batch(self) -> int | None:
        """Return the last committed batch ID, or None if there is none."""
        version = self.folder.latest()
        return version.notes["batch"] if version else None

    def upsert(
        self, changes: DataFrame, batch_id: int | None = None, **logs: DataFrame
    ) -> None:
        """Upsert ``changes`` and write any ``logs`` with them. Batch IDs must increase; replays are skipped."""
        last_batch_id = self.last_batch()
        if (
            batch_id is not None
            and last_batch_id is not None
            and batch_id <= last_batch_id
        ):
            return
        with self.folder.publish() as pending:
            pending.notes["batch"] = last_batch_id if batch_id is None else batch_id
            for name, df in {"changes": changes, **logs}.items():
                pending.parquet(name, df)
            if self._compacts and pending.number % CHANGES_PER_SNAPSHOT == 0:
                self._compact(pending)

    def read(self, wanted: DataFrame | None = None) -> DataFrame | None:
        """Read the table, optionally filtered to the keys in ``wanted``. Return None before the first upsert."""
        versions = self._live_editions()
        return self._merge(versions, wanted) if versions else None

    def last_changes(self) -> DataFrame:
        return self.folder.current().read("changes")

    def changes_of_batches(
        self, after_batch_id: int | None, end_batch_id: int
    ) -> DataFrame:
        """Return the unmerged changes for batch IDs in the range ``(after_batch_id, end_batch_id]``."""
        newer_versions = takewhile(
            lambda version: after_batch_id is None
            or version.notes["batch"] > after_batch_id,
            self.folder.editions(),
        )
        return self._read_all(
            "changes",
            [
                version
                for version in newer_versions
                if version.notes["batch"] <= end_batch_id
            ],
        )

    def history(self, name: str = "changes") -> DataFrame:
        """Return every row ever upserted, or every row written to the log called ``name``."""
        return self._read_all(name, self.folder.editions())

    def _read_all(self, name: str, versions: Iterable[Snapshot]) -> DataFrame:
        paths = [version.path(name) for version in versions]
        return self.folder.spark.read.schema(
            self.folder.current().read(name).schema
        ).parquet(*paths)

    def _compact(self, pending: PendingSnapshot) -> None:
        versions = [pending, *self._live_editions()]
        partition_expr = self._part
        partition_expr = (
            pending.key_bucket(self.keys) if partition_expr is None else partition_expr
        )
        base_version = versions[-1] if "snapshot" in versions[-1].datasets else None
        changes = union_all(
            version.read("changes")
            for version in versions
            if version is not base_version
        )
        changed_partitions = distinct_partitions(changes, partition_expr)
        pending.write_parts(
            "snapshot",
            self._merge(versions, parts=changed_partitions),
            partition_expr,
            base_version,
            changed_partitions,
        )

    def _live_editions(self) -> list[Snapshot]:
        active_versions = []
        for version in self.folder.editions():
            active_versions.append(version)
            if "snapshot" in version.datasets:
                break
        return active_versions

    def _merge(
        self,
        versions: list[Snapshot],
        wanted: DataFrame | None = None,
        parts: set | None = None,
    ) -> DataFrame:
        def read_version(version: Snapshot) -> DataFrame:
            version_df = version.read(
                "snapshot" if "snapshot" in version.datasets else "changes", parts
            )
            return version_df.withColumn("_edition", lit(version.number))

        df = union_all(map(read_version, versions))
        if wanted is not None:
            df = df.join(wanted.select(*self.keys), self.keys, "left_semi")
        if len(versions) == 1:
            return df.drop("_edition")
        if self._combine:
            return self._combine(df.drop("_edition"))
        return get_latest_versions(df, self.keys, ["_edition"]).drop("_edition")
