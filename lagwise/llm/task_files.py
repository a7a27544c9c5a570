"""Binary file I/O for Spark tasks in a directory shared by all executors."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from lagwise.sources.storage import make_folder


@dataclass(frozen=True)
class TaskFolder:
    """A directory identified by its fully qualified URI, on any filesystem that Arrow supports."""

    address: str

    @classmethod
    def make(cls, spark: SparkSession, location: str) -> TaskFolder:
        return cls(make_folder(spark, location))

    def create(self, prefix: str) -> tuple[str, pa.NativeFile]:
        """Create a file and return its name and output stream. Names are unique across task attempts."""
        name = f"{prefix}-{uuid.uuid4().hex}.bin"
        filesystem, path = self._place
        return name, filesystem.open_output_stream(f"{path}/{name}", compression=None)

    def open(self, name: str) -> pa.NativeFile:
        filesystem, path = self._place
        return filesystem.open_input_file(f"{path}/{name}")

    def discard(self, name: str) -> None:
        """Delete a file that the caller created with :meth:`create`."""
        filesystem, path = self._place
        filesystem.delete_file(f"{path}/{name}")

    @cached_property
    def _place(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.address.replace("s3a://", "s3://", 1))
