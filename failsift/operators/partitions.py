"""Helpers for estimating DataFrame size and choosing partition counts."""

from pyspark.sql import DataFrame

_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_MIN_TASK_BYTES = 128 * 1024


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without triggering a job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_broadcast_sized(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input to parallelize expensive per-row work. Large inputs are unchanged.

    Spark does not split files below a few megabytes, and that much compressed text takes seconds
    to mask. Input that already has enough splits to use every core is never shuffled.
    """
    if df.isStreaming:
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(df)
    num_partitions = min(num_cores, size_bytes // _MIN_TASK_BYTES)
    is_small = num_partitions > 1 and size_bytes < num_cores * _MIN_SPLIT_BYTES
    return (
        df.repartition(num_partitions)
        if is_small and len(df.inputFiles()) < num_partitions
        else df
    )
