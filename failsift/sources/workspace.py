"""Working storage in the shared folder that the cluster names in ``spark.checkpoint.dir``.

What is kept there survives the loss of any executor. Only ``scratch_tables`` are removed again.
Returned DataFrames may still read everything else, so give the folder a retention rule.
"""

import functools
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from failsift.sources.files import HadoopFiles

# Limit row group size: some rows contain long text, and readers may decode a whole group at once.
ROW_GROUP_BYTES = 32 * 1024 * 1024


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _local_folder().name


def new_run_id() -> str:
    """Generate a unique run ID that sorts chronologically."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/failsift/{prefix}-{new_run_id()}"


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it. Fails if ``path`` exists."""
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_run(df: DataFrame, output_dir: str, table: str) -> DataFrame:
    """Write ``df`` to a new ``run=<id>`` partition of ``<output_dir>/<table>`` and read it back."""
    return save_table(df, f"{output_dir}/{table}/run={new_run_id()}")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage.

    Writing a table is preferred to checkpointing: later reads can prune columns, and joins are
    planned from its actual size instead of an estimate that compounds with every loop iteration.
    """
    return save_table(df, new_folder(df.sparkSession, "work"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``materialize`` variant whose tables are deleted on exit, e.g. for a micro-batch."""
    with HadoopFiles(spark).staging_folder(
        f"{shared_folder(spark)}/failsift"
    ) as scratch_dir:
        yield lambda df: save_table(df, f"{scratch_dir}/{new_run_id()}")


@functools.cache
def _local_folder() -> tempfile.TemporaryDirectory:
    """Return the fallback directory for local mode, which is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="failsift-", ignore_cleanup_errors=True)
