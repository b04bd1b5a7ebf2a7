"""Directory listing and shared scratch space on any file system that Spark supports."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Ids and keys are hex strings, which compress poorly with Spark's default codec.
PARQUET_CODEC = "zstd"

_temporary_folders: ContextVar[list | None] = ContextVar(
    "temporary_folders", default=None
)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme that the catalog requires."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return the files and folders that match a glob pattern, sorted by name."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return (
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


class OwnedFolders:
    """Tracks the folders created by this run, which are the only ones it may delete."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: set[str] = set()

    def make(self, path: str) -> str:
        file_system, hadoop_path = _get_filesystem_and_path(self._spark, path)
        if file_system.exists(hadoop_path):
            raise FileExistsError(path)
        file_system.mkdirs(hadoop_path)
        self._made.add(path)
        return path

    def remove_if_own(self, path: str) -> None:
        if path in self._made:
            file_system, hadoop_path = _get_filesystem_and_path(self._spark, path)
            file_system.delete(hadoop_path, True)
            self._made.remove(path)


def _get_scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder under the checkpoint directory, deleted on application exit."""
    file_system, hadoop_path = _get_filesystem_and_path(
        spark, f"{_get_scratch_root(spark)}/moundmart-{uuid.uuid4().hex}"
    )
    file_system.mkdirs(hadoop_path)
    if (tracked_folders := _temporary_folders.get()) is None:
        file_system.deleteOnExit(hadoop_path)
    else:
        tracked_folders.append((file_system, hadoop_path))
    return hadoop_path.toString()


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """Delete the scratch folders created inside the `with` block when it exits."""
    tracked_folders: list = []
    token = _temporary_folders.set(tracked_folders)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for file_system, hadoop_path in tracked_folders:
            file_system.delete(hadoop_path, True)


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to shared scratch space and read it back, so it is computed only once.

    This truncates the lineage in a way that survives executor loss. Downstream steps also get
    column pruning and accurate size statistics for choosing a join strategy.
    """
    path = f"{create_scratch_folder(df.sparkSession)}/rows"
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def set_aside(df: DataFrame) -> DataFrame:
    """Materialize with a codec suited to warehouse rows, which are mostly ids and keys."""
    return materialize(df, PARQUET_CODEC)
