"""Shared scratch storage and small-file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from threading import get_ident

from pyspark.sql import DataFrame, SparkSession

# Dictionary encoding costs more time than it saves for a table that is read only a few times. Rows may
# hold large packed arrays, so the writer checks the page size starting from the first row.
_SCRATCH_OPTIONS = {
    "parquet.enable.dictionary": False,
    "parquet.page.size.row.check.min": 1,
}

# Scratch folders created in each thread's active scope, keyed by thread ID.
_SCRATCH_FOLDERS_BY_SCOPE: dict[int, list[str]] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` folder. Only local sessions fall back to a temporary folder."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="lagwise-")
    file_system, path = _locate(spark, temp_dir)
    file_system.deleteOnExit(path)
    context.setCheckpointDir(temp_dir)
    return context.getCheckpointDir()


def unique_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/lagwise/{prefix}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder in shared storage, deleted when its :func:`scratch_scope` or the application exits."""
    folder = unique_folder_path(spark, prefix)
    file_system, path = _locate(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    _SCRATCH_FOLDERS_BY_SCOPE.get(get_ident(), []).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders this thread created in the block. They must not be read afterwards."""
    outer_folders = _SCRATCH_FOLDERS_BY_SCOPE.get(get_ident())
    _SCRATCH_FOLDERS_BY_SCOPE[get_ident()] = []
    try:
        yield
    finally:
        created_folders = _SCRATCH_FOLDERS_BY_SCOPE.pop(get_ident())
        if outer_folders is not None:
            _SCRATCH_FOLDERS_BY_SCOPE[get_ident()] = outer_folders
        for file_system, path in (_locate(spark, folder) for folder in created_folders):
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)


def materialize(df: DataFrame, compact: bool = False) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed once and survives executor loss.

    Each table gets its own folder from :func:`create_scratch_folder`. ``compact`` trades some speed for disk space.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "scratch")
    options = _SCRATCH_OPTIONS | ({"compression": "zstd"} if compact else {})
    df.write.options(**options).mode("append").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _locate(spark, location)
    return file_system.exists(path)


def require_path(spark: SparkSession, location: str) -> str:
    """Return ``location``, or raise ``FileNotFoundError`` if it does not exist."""
    if not exists(spark, location):
        raise FileNotFoundError(f"No such file or folder: {location}")
    return location


def make_folder(spark: SparkSession, location: str) -> str:
    """Create a folder if it does not exist and return its fully qualified URI."""
    file_system, path = _locate(spark, location)
    if not file_system.exists(path):
        file_system.mkdirs(path)
    return file_system.makeQualified(path).toUri().toASCIIString()


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file, or the total size of all files in a folder."""
    file_system, path = _locate(spark, location)
    return file_system.getContentSummary(path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    file_system, path = _locate(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def read_text(spark: SparkSession, location: str) -> str:
    file_system, path = _locate(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Create a new text file atomically, so readers never see a partial write."""
    file_system, path = _locate(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        raise FileExistsError(f"Another writer created {location} first")


def _locate(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
