"""DataFrame size estimation for repartitioning and broadcast decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundmart.sources.folders import materialize

# The smallest input that justifies a task's overhead, and the typical input split size.
MIN_TASK_BYTES = 512 << 10
SCAN_SPLIT_BYTES = 128 << 20
# Broadcast only within both limits, since a small compressed file can hold many rows.
BROADCAST_FILE_BYTES = 16 << 20
BROADCAST_ROWS = 1_000_000


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate. For a plain scan, this is the total file size."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a scan that is too small to use every core, ahead of expensive per-row work."""
    spark = rows.sparkSession
    size = estimated_bytes(rows)
    cores = spark.sparkContext.defaultParallelism
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    num_tasks = min(cores, size // MIN_TASK_BYTES)
    return (
        rows.repartition(num_tasks)
        if num_tasks > 1 and size < cores * split_bytes
        else rows
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a small file-backed DataFrame. Larger ones are left to shuffle."""
    is_small = (
        estimated_bytes(df) <= BROADCAST_FILE_BYTES and df.count() <= BROADCAST_ROWS
    )
    return F.broadcast(df) if is_small else df


def materialize_for_join(rows: DataFrame) -> DataFrame:
    """Materialize one side of a join so that its actual size determines whether it is broadcast.

    Adaptive query execution learns the size too late, once it is already shuffling the other side.
    """
    return broadcast_if_small(materialize(rows))
