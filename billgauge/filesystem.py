"""Directory and small-file utilities for any file system accessible to the Spark session."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class DirectoryEntry(NamedTuple):
    """A file or subdirectory in a directory listing."""

    name: str
    is_folder: bool


class FileInfo(NamedTuple):
    """A file's full path, size in bytes and modification time in epoch milliseconds."""

    path: str
    size: int
    modified: int


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, as reported by Spark's file sources."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def entries(spark: SparkSession, directory: str) -> list[DirectoryEntry]:
    """Return a directory's entries sorted by name, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, directory)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(
        DirectoryEntry(status.getPath().getName(), status.isDirectory())
        for status in statuses
    )


def list_files_recursive(spark: SparkSession, directory: str) -> Iterator[FileInfo]:
    """List files recursively, including the empty files that Spark's file sources skip."""
    fs, hadoop_path = _resolve(spark, directory)
    statuses = fs.listFiles(hadoop_path, True)
    while statuses.hasNext():
        status = statuses.next()
        yield FileInfo(
            status.getPath().toString(), status.getLen(), status.getModificationTime()
        )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a config file, into memory."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8-sig", "replace")
    finally:
        stream.close()


def create_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a temporary directory under ``parent`` that is deleted on application exit."""
    path = _create_unique_dir(spark, parent)
    fs, hadoop_path = _resolve(spark, path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary directory under ``parent`` that is deleted when the context exits."""
    path = _create_unique_dir(spark, parent)
    try:
        yield path
    finally:
        fs, hadoop_path = _resolve(spark, path)
        fs.delete(hadoop_path, True)


def _create_unique_dir(spark: SparkSession, parent: str) -> str:
    path = f"{parent.rstrip('/')}/billgauge-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)
    return path


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
