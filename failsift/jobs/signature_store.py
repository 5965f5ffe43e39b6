"""A persistent table of error counts per suite, updated incrementally by batch."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from failsift.functions.times import week_start
from failsift.operators.counts import (
    COUNT_COLUMNS,
    ERROR,
    count_events,
    first_example,
    count_by_status,
    sum_columns,
)
from failsift.operators.events import error_events
from failsift.sources.stored_table import StoredTable
from failsift.sources.workspace import materialize, new_folder, new_run_id

_SCHEMA = """
    test_suite string, signature string, events bigint, failed_tests bigint, unstable_tests bigint,
    example struct<message_pos: int, row_id: bigint, message_raw: string>,
    first_seen timestamp_ntz, last_seen timestamp_ntz"""
_WEEKLY_SCHEMA = f"{_SCHEMA}, batch string"


class SignatureStore:
    """Error aggregates stored at ``path``. All are mergeable, so no batch is ever reprocessed.

    A week that may still receive rows is not merged into ``table``. Its counts are staged in
    ``open_week``, overwritten on each run, and merged on read.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path, _SCHEMA, ERROR)
        self.open_week = StoredTable(spark, f"{path}/open_week", _WEEKLY_SCHEMA)

    def read(self) -> DataFrame:
        """Return counts, an example, and first and last seen times per suite and signature."""
        stored = self.table.read().unionByName(
            self._unmerged(self.open_week.read()).drop("batch")
        )
        combined = stored.groupBy(*ERROR).agg(*_merge_aggregates())
        example = col("example.message_raw").alias("example_message")
        return combined.select(
            *ERROR, *COUNT_COLUMNS, example, "first_seen", "last_seen"
        )

    def merge(self, batch: str, executions: DataFrame) -> None:
        """Merge a complete batch of executions. No-op if this batch name is already merged."""
        if not self.table.has(batch):
            self.table.combine(
                batch, materialize(_aggregate_errors(executions)), *_merge_aggregates()
            )

    def catch_up(self, executions: DataFrame, ends_complete: bool = False) -> list[str]:
        """Merge the ``received_at`` weeks that are not yet in the store, oldest first.

        ``executions`` must contain all rows received so far for each week it covers. The latest
        week stays open until a newer one arrives, unless ``ends_complete`` is true. Returns the
        merged weeks.
        """
        spark = executions.sparkSession
        week = col("batch")
        batched = executions.withColumn(
            "batch", week_start("received_at").cast("string")
        )
        pending = self._unmerged(batched)
        pending_weeks = _distinct_batches(pending)
        staged = self._unmerged(self.open_week.read()).filter(~week.isin(pending_weeks))
        if not (weeks := sorted(pending_weeks + _distinct_batches(staged))):
            return []

        # Aggregate all pending weeks in one pass; filtering per week would rescan the log.
        folder = new_folder(spark, "weekly-counts")
        _aggregate_errors(pending, "batch").unionByName(staged).write.partitionBy(
            "batch"
        ).parquet(folder)
        weekly_counts = spark.read.schema(_WEEKLY_SCHEMA).parquet(folder)
        complete_weeks = weeks if ends_complete else weeks[:-1]
        for batch in complete_weeks:
            self.table.combine(
                batch, weekly_counts.filter(week == batch), *_merge_aggregates()
            )
        self.open_week.overwrite(new_run_id(), self._unmerged(weekly_counts))
        return complete_weeks

    def _unmerged(self, df: DataFrame) -> DataFrame:
        return df.filter(~col("batch").isin(self.table.batches()))


def _distinct_batches(df: DataFrame) -> list[str]:
    return [batch for (batch,) in df.select("batch").distinct().collect()]


def _merge_aggregates() -> list[Column]:
    return [
        *sum_columns(*COUNT_COLUMNS),
        F.min("example").alias("example"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]


def _aggregate_errors(executions: DataFrame, *keys: str) -> DataFrame:
    return count_events(
        error_events(executions),
        [*keys, *ERROR],
        *count_by_status(),
        first_example().alias("example"),
        F.min("finished_at").alias("first_seen"),
        F.max("finished_at").alias("last_seen"),
    )
