"""Base class and shared helpers for streaming jobs."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import (
    DataStreamWriter,
    StreamingQuery,
    StreamingQueryListener,
)
from pyspark.sql.streaming.listener import StreamingQueryProgress

from failsift.sources.stored_table import StoredTable

log = logging.getLogger(__name__)


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoints in ``folder``.

    On restart, Spark replays an unfinished micro-batch with the same batch id, and a stored table
    commits each id only once. Together these give exactly-once semantics. A job with several
    tables writes them in a fixed order, so each step can depend on the previous ones.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def sinks(self, *streams: DataFrame) -> Mapping[str, DataStreamWriter]:
        """Return the job's unstarted stream writers, keyed by name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def start(self, *streams: DataFrame, **trigger: str | bool) -> list[StreamingQuery]:
        """Start or resume the job. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        listener = _DroppedRowListener(self.spark)
        self.spark.streams.addListener(listener)
        queries = self._start(streams, trigger)
        listener.running.update(str(query.runId) for query in queries)
        return queries

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available data, then stop."""
        queries = self._start(streams, {"availableNow": True})
        try:
            for query in queries:
                query.awaitTermination()
                for progress in query.recentProgress:
                    _warn_of_dropped_rows(progress)
        finally:
            for query in queries:
                query.stop()

    def table(
        self,
        name: str,
        schema: str,
        keys: Sequence[str] = (),
        part: Column | None = None,
    ) -> StoredTable:
        """Return the stored table ``name`` in the job's folder."""
        return StoredTable(self.spark, f"{self.folder}/{name}", schema, keys, part=part)

    def _start(
        self, streams: Sequence[DataFrame], trigger: Mapping
    ) -> list[StreamingQuery]:
        queries = []
        for name, sink in self.sinks(*streams).items():
            sink = sink.option(
                "checkpointLocation", f"{self.folder}/checkpoints/{name}"
            )
            queries.append((sink.trigger(**trigger) if trigger else sink).start())
        return queries


class _DroppedRowListener(StreamingQueryListener):
    """Logs dropped rows for the run ids in ``running``, and unregisters after the last one ends."""

    def __init__(self, spark: SparkSession):
        self._streams = spark.streams
        self.running: set[str] = set()

    def onQueryStarted(self, event) -> None:
        """No-op: no rows are dropped before the first batch."""

    def onQueryProgress(self, event) -> None:
        if str(event.progress.runId) in self.running:
            _warn_of_dropped_rows(event.progress)

    def onQueryTerminated(self, event) -> None:
        if self.running == {str(event.runId)}:
            self._streams.removeListener(self)
        self.running.discard(str(event.runId))


def _warn_of_dropped_rows(progress: StreamingQueryProgress) -> None:
    """Log a warning if the watermark dropped any rows.

    Spark counts dropped rows after partial aggregation, so the count is a lower bound.
    """
    if dropped := sum(
        state.numRowsDroppedByWatermark for state in progress.stateOperators
    ):
        message = "batch %d left out %d or more rows that came out of order, behind the watermark"
        log.warning(message, progress.batchId, dropped)


def foreach_batch(
    stream: DataFrame, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Call ``handler`` with each micro-batch's new or updated rows and its batch id."""
    return stream.writeStream.outputMode("update").foreachBatch(handler)


def write_to_table(
    stream: DataFrame, table: StoredTable, delete_if: Column | None = None
) -> DataStreamWriter:
    """Apply the new or updated rows of each micro-batch to ``table``."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # A replayed batch must still be evaluated, or the state store would not advance.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.apply(batch_id, batch_df, delete_if)

    return foreach_batch(stream, write_batch)


def min_time_literal(df: DataFrame, time_col: Column) -> Column:
    """Return the minimum of ``time_col`` in a batch as a literal, to enable file skipping."""
    (min_time,) = df.agg(F.min(time_col).cast("string")).first()
    return lit(min_time).cast("timestamp_ntz")
