"""Paths on the cluster's file system, and the shared working folder used by jobs."""

from __future__ import annotations

import functools
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from tickloom.session import create_empty_dataframe

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# File stream options. By default, Spark skips files over a week older than the newest file it has seen.
FILE_STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}

_MAX_CONCURRENT_CALLS = 16

Item = TypeVar("Item")
Result = TypeVar("Result")


class SharedPath:
    """A file or folder on any file system that Spark can access. Does not support deletion."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location.rstrip("/")

    def __str__(self) -> str:
        return self.location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.location}/{name}")

    @property
    def name(self) -> str:
        return self.location.rpartition("/")[2]

    @property
    def parent(self) -> SharedPath:
        return SharedPath(self.spark, self.location.rpartition("/")[0])

    @functools.cached_property
    def _path(self):
        return _java_class(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.location)

    @functools.cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def summary(self) -> str:
        """Return a fingerprint of the total size and file and folder counts; empty if there is no data."""
        content_summary = self._fs.getContentSummary(self._path)
        size = content_summary.getLength()
        return (
            f"{size} bytes, {content_summary.getFileCount()} files, {content_summary.getDirectoryCount()} folders"
            if size
            else ""
        )

    def set_modified(self, mtime_ms: int) -> bool:
        """Set the modification time and return whether the file system persisted it."""
        self._fs.setTimes(self._path, mtime_ms, -1)
        return self._fs.getFileStatus(self._path).getModificationTime() == mtime_ms

    def children(self) -> list[SharedPath]:
        """List entries sorted by name, excluding those Spark treats as hidden; empty if the folder is missing."""
        if not self.exists():
            return []
        names = sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )
        return [self / name for name in names if not name.startswith(("_", "."))]

    def partitions(self, column: str) -> dict[str, SharedPath]:
        """Return the immediate ``column=value`` subfolders, keyed by partition value."""
        prefix = f"{column}="
        return {
            child.name.removeprefix(prefix): child
            for child in self.children()
            if child.name.startswith(prefix)
        }

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self.parent / f".{self.name}.{unique_name()}"
        stream = self._fs.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.move_to(self)

    def move_to(self, target: SharedPath) -> None:
        """Rename this path to ``target`` without overwriting an existing path."""
        if target.exists():
            raise FileExistsError(target.location)
        target.parent.make_folder()
        if not self._fs.rename(self._path, target._path):
            error_type = FileExistsError if target.exists() else OSError
            raise error_type(f"could not move {self} to {target}")


class TemporaryFolder(SharedPath):
    """A folder with a newly generated unique name. This is the only kind of path that can be deleted."""

    def __init__(self, parent: SharedPath, purpose: str) -> None:
        super().__init__(parent.spark, f"{parent}/{purpose}-{unique_name()}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)


@functools.cache
def _java_class(jvm, name: str):
    return getattr(jvm, name)


def map_concurrently(
    func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, since file system calls are I/O-bound."""
    items = list(items)
    if len(items) < 2:
        return list(map(func, items))
    with ThreadPoolExecutor(_MAX_CONCURRENT_CALLS) as pool:
        return list(pool.map(func, items))


def read_parquet(folder: SharedPath, schema: str) -> DataFrame:
    """Read a Parquet folder with columns in ``schema`` order. A missing folder is treated as empty."""
    empty_df = create_empty_dataframe(folder.spark, schema)
    if not folder.exists():
        return empty_df
    return (
        folder.spark.read.schema(schema).parquet(str(folder)).select(empty_df.columns)
    )


def unique_name() -> str:
    return uuid.uuid4().hex[:16]


@functools.cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tickloom-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder that lasts for
    the lifetime of the process.
    """
    spark_context = spark.sparkContext
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or spark_context.getCheckpointDir()
    )
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", spark_context.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return f"file://{_get_local_temp_folder().name}"


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{purpose}-{unique_name()}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[SharedPath]:
    """Yield a temporary folder under the shared folder, and delete it on exit."""
    folder = TemporaryFolder(SharedPath(spark, get_shared_folder(spark)), purpose)
    try:
        yield folder
    finally:
        folder.remove()


def materialize(
    df: DataFrame, purpose: str, parent: SharedPath | None = None
) -> DataFrame:
    """Truncate the lineage of ``df`` by writing it to a table, which survives executor loss.

    The table is written to the shared folder, or under ``parent`` (a :func:`scratch_folder`) if given.
    """
    location = (
        str(TemporaryFolder(parent, purpose))
        if parent
        else new_workspace(df.sparkSession, purpose)
    )
    return write_and_read(df, location)


def write_and_read(df: DataFrame, location: str) -> DataFrame:
    """Write ``df`` to a new Parquet table and read it back."""
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)
