"""Staging tables for shuffle-heavy jobs, and tokenizer file paths."""

import os
from pathlib import Path

from pyspark.sql import DataFrame

from failsift.sources.workspace import materialize

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and have Spark clean up its shuffle files.

    The table survives executor loss, so the shuffle files are never needed again. Without
    cleanup, they would fill the executors' disks until the next garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def tokenizer_path(filename: str) -> Path:
    """Resolve ``filename`` against the ``TOKENIZER_DIR`` environment variable."""
    return Path(os.environ["TOKENIZER_DIR"], filename)
