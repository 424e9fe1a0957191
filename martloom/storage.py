"""File utilities for any Hadoop-compatible file system, and the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable
from datetime import datetime, timezone
from functools import cache

from pyspark.sql import SparkSession

from martloom.errors import ConfigurationError

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Codec for tables, logs and intermediate results. It compresses their repetitive text much better than Snappy.
COMPRESSION = "zstd"


def new_run_id() -> str:
    """Return a unique run id that sorts by creation time."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


class Location:
    """A fully qualified path. Pass ``str(location)`` to Spark readers and writers."""

    def __init__(self, spark: SparkSession, path: object) -> None:
        self.spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self}/{name}")

    @property
    def parts(self) -> list[str]:
        """The path components, starting from the file system root."""
        return [name for name in self._path.toUri().getPath().split("/") if name]

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def names(self) -> list[str]:
        """Return the names of this folder's direct children, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._files.getContentSummary(self._path).getLength()

    def publish_text(self, content: str) -> None:
        """Create a file atomically, so readers never see a partial write."""
        temp_file = Location(self.spark, f"{self}.draft")
        temp_file.write_text(content)
        temp_file.rename(self)

    def write_text(self, content: str) -> None:
        self.write_bytes(content.encode())

    def write_bytes(self, content: bytes) -> None:
        stream = self._files.create(self._path)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def rename(self, target: Location) -> None:
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def move_into(self, target: Location, names: Iterable[str]) -> None:
        """Move the named entries from this folder to ``target``, where they must not already exist."""
        path_cls = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")
        existing_names = set(target.names())
        for name in names:
            if name in existing_names or not self._files.rename(
                path_cls(self._path, name), path_cls(target._path, name)
            ):
                raise OSError(f"could not move {name} from {self} to {target}")


class RunFolder(Location):
    """A new, uniquely named folder. This is the only kind of path that the library ever deletes."""

    def __init__(self, parent: Location) -> None:
        super().__init__(parent.spark, f"{parent}/{new_run_id()}")

    def discard(self) -> None:
        self._files.delete(self._path, True)


def scratch_folder(spark: SparkSession) -> RunFolder:
    """Return a new folder under the session's checkpoint directory, accessible to all executors."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ConfigurationError(
                f"set {CHECKPOINT_SETTING} to a folder shared by the cluster"
            )
        checkpoint_dir = _local_scratch()
    return RunFolder(Location(spark, f"{checkpoint_dir}/martloom"))


@cache
def _local_scratch() -> str:
    """Return a temporary directory to use in local mode when no checkpoint directory is set."""
    return tempfile.mkdtemp(prefix="martloom-")
