"""Hadoop FileSystem operations missing from the DataFrame API, for any storage Spark supports."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether `path` contains the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the file or directory at `path`, or 0 if it is missing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names directly under `path`, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


class StagingFolder:
    """A staging directory with a unique generated name. Cleanup never deletes any other path."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/staging-{uuid.uuid4().hex}"
        self._spark = spark
        self._store, self._location = _get_filesystem_and_path(spark, self.path)

    def write(self, name: str, content: bytes) -> str:
        """Write a new file in the directory and return its fully qualified path."""
        fs, hadoop_path = _get_filesystem_and_path(self._spark, f"{self.path}/{name}")
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(content)
        return fs.makeQualified(hadoop_path).toString()

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._store.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion on application exit. It must already exist."""
        self._store.deleteOnExit(self._location)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
