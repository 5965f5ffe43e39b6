"""Replay historical data through a streaming job to backfill its tables or to test it."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, width_bucket

from failsift.functions.times import epoch_seconds
from failsift.operators.partitions import estimated_bytes
from failsift.sources.files import HadoopFiles
from failsift.sources.workspace import ROW_GROUP_BYTES, new_folder
from failsift.streaming.job import StreamJob

DEFAULT_BATCHES = 3

_MIN_FILE_ROWS = 16_384
_BYTES_PER_PARTITION = 1024 * 1024


class Replay:
    """Replay a table as a file ``stream``, in ``num_batches`` equal intervals of ``arrival_col``.

    Rows with a null arrival time go in the first batch.
    """

    def __init__(
        self, df: DataFrame, arrival_col: str, num_batches: int = DEFAULT_BATCHES
    ):
        spark = df.sparkSession
        self._files = HadoopFiles(spark)
        self._folder = new_folder(spark, "replay")

        ts = epoch_seconds(col(arrival_col)).cast("double")
        start, end, count = df.agg(F.min(ts), F.max(ts) + 1, F.count("*")).first()
        batch_index = width_bucket(ts, lit(start or 0), lit(end or 1), num_batches) - 1
        staged = df.withColumn("delivery", coalesce(batch_index, lit(0)))
        # Cap rows per file, or time-sorted input would yield too few files per batch for all cores.
        max_rows = max(
            count // (num_batches * spark.sparkContext.defaultParallelism),
            _MIN_FILE_ROWS,
        )
        writer = staged.write.partitionBy("delivery").option(
            "maxRecordsPerFile", max_rows
        )
        # A task sorts all its rows by ``delivery`` unless the concurrent writer limit exceeds the
        # number of batches. With this limit it only buffers one row group per batch.
        with _override_conf(
            spark, "spark.sql.maxConcurrentOutputFileWriters", num_batches + 1
        ):
            writer.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
                f"{self._folder}/waiting"
            )

        inbox = f"{self._folder}/inbox"
        self._files.make_folder(inbox)
        self.stream = spark.readStream.schema(df.schema).parquet(
            inbox, recursiveFileLookup=True
        )

    def deliver(self, batch_index: int) -> None:
        """Move the files of the given batch (zero-based) into the stream's source directory."""
        for batch_dir in self._files.glob(
            f"{self._folder}/waiting/delivery={batch_index}"
        ):
            self._files.move(batch_dir, f"{self._folder}/inbox/{batch_index}")


def backfill(
    job: StreamJob, *inputs: tuple[DataFrame, str], num_batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Replay ``(DataFrame, arrival column)`` inputs through a new job and return its result.

    The job stops after each batch and resumes from its checkpoint for the next.
    """
    replays = [Replay(df, arrival_col, num_batches) for df, arrival_col in inputs]
    with _limit_shuffle_partitions(
        job.spark, sum(estimated_bytes(df) for df, _ in inputs)
    ):
        for batch_index in range(num_batches):
            for replay in replays:
                replay.deliver(batch_index)
            job.catch_up(*(replay.stream for replay in replays))
    return job.read()


def _limit_shuffle_partitions(
    spark: SparkSession, size_bytes: int
) -> AbstractContextManager[None]:
    """Temporarily cap shuffle partitions based on the core count and the input size.

    Spark never coalesces state store partitions, and each one writes files in every batch.
    """
    conf_key = "spark.sql.shuffle.partitions"
    max_partitions = max(
        spark.sparkContext.defaultParallelism, size_bytes // _BYTES_PER_PARTITION
    )
    return _override_conf(
        spark, conf_key, min(int(spark.conf.get(conf_key)), max_partitions)
    )


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    """Override a session config value and restore it on exit."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)
