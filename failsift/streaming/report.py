"""The top-N report, updated incrementally from a stream of test results."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, inline, struct
from pyspark.sql.streaming import DataStreamWriter

from failsift.operators.counts import (
    COUNT_COLUMNS,
    DEFAULT_TOP_N,
    ERROR,
    SUITE_KEYS,
    rank_top_errors,
    aggregate_error_counts,
)
from failsift.operators.report import report_schema, pivot_report
from failsift.sources.workspace import scratch_tables
from failsift.streaming.job import StreamJob, foreach_batch

_TOP_ERRORS_SCHEMA = """
    leaders array<struct<
        signature: string, events: bigint, failed_tests: bigint, unstable_tests: bigint,
        example: struct<message_pos: int, row_id: bigint, message_raw: string>>>"""


class LiveReport(StreamJob):
    """Maintains the report over all results received so far, including late data.

    The state store holds the counts for all errors. Counts only increase, so a suite's new top N
    comes from its previous top N and the errors updated in the current batch. A batch therefore
    never needs to read the long tail.
    """

    def __init__(self, spark: SparkSession, folder: str, n: int = DEFAULT_TOP_N):
        super().__init__(spark, folder)
        self.n = n
        self.report = self.table(
            "report", f"{report_schema(n)}, {_TOP_ERRORS_SCHEMA}", SUITE_KEYS
        )

    def sinks(self, results: DataFrame) -> Mapping[str, DataStreamWriter]:
        return {"report": foreach_batch(aggregate_error_counts(results), self._refresh)}

    def read(self) -> DataFrame:
        return self.report.read().drop("leaders")

    def _refresh(self, updated_counts: DataFrame, batch_id: int) -> None:
        with scratch_tables(self.spark) as materialize:
            batch_top_n = materialize(
                rank_top_errors(updated_counts, self.n).drop("error_rank")
            )
            self.report.apply(batch_id, self._rerank(batch_top_n))

    def _rerank(self, batch_top_n: DataFrame) -> DataFrame:
        stored_top_n = self.report.read_matching(batch_top_n).select(
            "test_suite", inline("leaders")
        )
        candidates = (
            batch_top_n.unionByName(stored_top_n)
            .repartition("test_suite")
            .groupBy(*ERROR)
            .agg(
                *(F.max(name).alias(name) for name in COUNT_COLUMNS),
                F.min("example").alias("example"),
            )
        )
        top_errors_col = collect_list(
            struct("signature", *COUNT_COLUMNS, "example")
        ).alias("leaders")
        return pivot_report(
            rank_top_errors(candidates, self.n), self.n, extra=[top_errors_col]
        )
