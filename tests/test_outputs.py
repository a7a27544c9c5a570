"""Published output versions and keyed tables stay consistent across failures and retries."""

import csv
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr, lit, raise_error

from lagwise.sources import storage
from lagwise.sources.keyed_table import KeyedTable
from lagwise.sources.outputs import OutputFolder
from tests.compare import assert_same_rows


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    folder = OutputFolder(spark, tmp_path)
    with folder.publish() as draft:
        draft.parquet("numbers", spark.range(2))
    with pytest.raises(Exception, match="made-up failure"), folder.publish() as draft:
        draft.parquet("numbers", spark.range(5))
        draft.json(
            "broken",
            spark.range(1).select(raise_error("made-up failure").cast("string")),
        )
    assert OutputFolder(spark, tmp_path).current().read("numbers").count() == 2
    with folder.publish() as draft:
        draft.parquet("numbers", spark.range(7))
    assert OutputFolder(spark, tmp_path).current().read("numbers").count() == 7


def test_only_first_concurrent_commit_succeeds(spark, tmp_path):
    with pytest.raises(FileExistsError), OutputFolder(
        spark, tmp_path
    ).publish() as slow_writer:
        slow_writer.notes["writer"] = "slow"
        with OutputFolder(spark, tmp_path).publish() as fast_writer:
            fast_writer.notes["writer"] = "fast"
    assert OutputFolder(spark, tmp_path).current().notes == {"writer": "fast"}


def test_every_csv_file_has_exactly_one_header(spark, tmp_path):
    rows = [
        (row_id, "a,b", f"{row_id},x") if row_id % 3 else (row_id, "a", f"{row_id}")
        for row_id in range(60)
    ]
    with OutputFolder(spark, tmp_path).publish() as draft:
        draft.csv_lines(
            "lines",
            spark.createDataFrame(rows, "id int, csv_header string, csv_line string"),
            ["id"],
        )
    readers = [
        csv.DictReader(path.read_text().splitlines())
        for path in Path(draft.path("lines")).rglob("part-*")
    ]
    actual = sorted(
        (int(record["a"]), record.get("b")) for reader in readers for record in reader
    )
    assert actual == [(row_id, "x" if row_id % 3 else None) for row_id in range(60)]


def test_upserts_replace_rows_across_snapshots_and_skip_replayed_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("lagwise.sources.keyed_table.CHANGES_PER_SNAPSHOT", 3)
    table = KeyedTable(OutputFolder(spark, tmp_path), ["id"])
    assert table.read() is None
    for batch_id in (0, 1, 2, 2, 3, 1):
        table.upsert(
            spark.range(batch_id, batch_id + 2).withColumn("batch", lit(batch_id)),
            batch_id,
        )
    reopened = KeyedTable(OutputFolder(spark, tmp_path), ["id"])
    assert_same_rows(reopened.read(), [(0, 0), (1, 1), (2, 2), (3, 3), (4, 3)])
    assert_same_rows(reopened.read(wanted=spark.range(1, 2)), [(1, 1)])
    assert reopened.history().count() == 8


def list_written_partitions(version, name: str) -> list[str]:
    return sorted(path.name for path in Path(version.path(name)).glob("_part=*"))


def test_compaction_writes_only_changed_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("lagwise.sources.keyed_table.CHANGES_PER_SNAPSHOT", 2)
    table = KeyedTable(OutputFolder(spark, tmp_path), ["id"], part=expr("id div 10"))
    for batch_id, id_range in enumerate([(0, 50), (50, 60), (12, 13), (60, 61)]):
        table.upsert(
            spark.range(*id_range).withColumn("batch", lit(batch_id)), batch_id
        )
    assert list_written_partitions(table.folder.current(), "snapshot") == [
        "_part=1",
        "_part=6",
    ]
    assert_same_rows(
        table.read(), [(n, {12: 2, 60: 3}.get(n, n // 50)) for n in range(61)]
    )


@pytest.mark.parametrize("form", ["parquet", "json"])
def test_replace_records_writes_only_changed_partitions(spark, tmp_path, form):
    folder = OutputFolder(spark, tmp_path)
    partition_expr = expr("id div 10")
    original_df = spark.range(41).withColumn("value", col("id"))
    with folder.publish() as draft:
        draft.replace_records(
            "numbers", original_df, ["id"], part=partition_expr, form=form
        )
    updated_df = original_df.filter("id between 10 and 39").replace(25, -1, ["value"])
    with folder.publish() as draft:
        draft.replace_records(
            "numbers", updated_df, ["id"], spark.range(10, 41), partition_expr, form
        )
    assert list_written_partitions(draft, "numbers") == ["_part=2"]
    assert_same_rows(
        folder.current().read("numbers"), [(n, -1 if n == 25 else n) for n in range(40)]
    )


def test_scratch_tables_are_written_to_shared_folder(spark):
    files = storage.materialize(spark.range(3)).inputFiles()
    assert files and all(
        storage.get_shared_folder(spark).removeprefix("file:") in file for file in files
    )
