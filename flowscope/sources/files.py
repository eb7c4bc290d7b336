"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

import time
from collections.abc import Collection, Sequence
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, excluding those that Spark treats as hidden.

    A missing folder returns an empty list.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder that is removed when the application ends."""
    folder = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. The file must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/.draft-{uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def deliver_in_order(spark: SparkSession, files: Sequence[str], folder: str) -> None:
    """Move ``files`` into ``folder`` one at a time so that a stream reads them in that order.

    File streams order their input by modification time. Parallel write tasks finish in arbitrary
    order, so each file's modification time is reset before the move.
    """
    fs, target_folder = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(target_folder)
    for path in files:
        _, source_path = _resolve_hadoop_path(spark, path)
        time.sleep(0.001)
        fs.setTimes(source_path, time.time_ns() // 10**6, -1)
        if not fs.rename(
            source_path,
            _resolve_hadoop_path(spark, f"{folder}/{source_path.getName()}")[1],
        ):
            raise OSError(f"cannot move {path} to {folder}")


class CreatedFileTracker:
    """Track the paths a job created in this run, which are the only ones it may delete."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: set[str] = set()

    def add(self, *paths: str) -> None:
        """Register paths that the job has just written."""
        self._paths.update(paths)

    def keep_only(self, retained_paths: Collection[str]) -> None:
        """Delete all tracked paths except ``retained_paths`` and their ancestors."""
        for path in sorted(self._paths):
            if not any(
                f"{retained}/".startswith(f"{path}/") for retained in retained_paths
            ):
                fs, hadoop_path = _resolve_hadoop_path(self._spark, path)
                fs.delete(hadoop_path, True)
                self._paths.remove(path)
