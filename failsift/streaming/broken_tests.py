"""Streaming job that tracks currently failing tests."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, get, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from failsift.analytics.verdicts import VERDICT_ORDER, verdicts
from failsift.functions.signatures import signatures
from failsift.functions.text import is_filled
from failsift.operators.counts import TEST_KEYS
from failsift.operators.events import messages_array
from failsift.operators.joins import salted_join
from failsift.sources.stored_table import hash_part
from failsift.sources.workspace import scratch_tables
from failsift.streaming.job import StreamJob, foreach_batch


class BrokenTests(StreamJob):
    """Track tests whose latest verdict is a failure, with the failure streak's length and start.

    Verdicts are ordered by finish time, so a late-arriving pass can truncate a streak at any point.
    The job therefore stores each test's last pass and all later failures, as rows in ``recent``
    rather than as one value per test, which would grow without bound for a test that never passes.
    These rows omit messages: a failing test's latest verdict is either new or already in ``broken``.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        recent_schema = """
            test_suite string, test_name string, row_id bigint, finished_at timestamp_ntz,
            is_failing boolean"""
        broken_schema = """
            test_suite string, test_name string, streak bigint, broken_since timestamp_ntz,
            last_row_id bigint, last_signature string"""
        self.recent = self.table(
            "recent", recent_schema, [*TEST_KEYS, "row_id"], hash_part(*TEST_KEYS)
        )
        self.broken = self.table(
            "broken", broken_schema, TEST_KEYS, hash_part(*TEST_KEYS)
        )

    def sinks(self, results: DataFrame) -> Mapping[str, DataStreamWriter]:
        message = when(
            col("is_failing"), get(F.filter(messages_array(results), is_filled), 0)
        )
        verdict_stream = verdicts(results).select(
            *self.recent.columns, message.alias("message")
        )
        return {"broken": foreach_batch(verdict_stream, self._update)}

    def read(self) -> DataFrame:
        return self.broken.read()

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        self._remember(batch_df.drop("message"), batch_id)
        is_failing = col("is_failing")
        inserted = self.recent.read_batch(batch_id)
        streaks = (
            self.recent.read_matching(inserted, TEST_KEYS)
            .groupBy(*TEST_KEYS)
            .agg(
                count_if(is_failing).alias("streak"),
                F.min(when(is_failing, col("finished_at"))).alias("broken_since"),
                F.max(struct(*VERDICT_ORDER))["row_id"].alias("last_row_id"),
            )
        )
        stored = self.broken.read_matching(inserted).select(
            "last_row_id", "last_signature"
        )
        incoming = batch_df.filter(is_failing).select(
            col("row_id").alias("last_row_id"), "message"
        )
        signature = coalesce("last_signature", signatures(array("message"))[0])
        streaks = streaks.join(stored, "last_row_id", "left").join(
            incoming, "last_row_id", "left"
        )
        streaks = streaks.withColumn("last_signature", signature)
        self.broken.apply(batch_id, streaks, col("streak") == 0)

    def _remember(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store the verdicts from each test's last pass onward and delete earlier ones."""
        sort_key = struct(*VERDICT_ORDER)
        last_pass = F.max(when(~col("is_failing"), sort_key)).alias("last_pass")
        is_outdated = (sort_key < col("last_pass")).eqNullSafe(True)
        with scratch_tables(self.spark) as materialize:
            stored = materialize(self.recent.read_matching(batch_df, TEST_KEYS))
            combined = batch_df.withColumn("is_stored", lit(False)).unionByName(
                stored.withColumn("is_stored", lit(True))
            )
            passes = materialize(combined.groupBy(*TEST_KEYS).agg(last_pass))
            changes = salted_join(combined, passes, TEST_KEYS).filter(
                col("is_stored") == is_outdated
            )
            self.recent.apply(batch_id, changes, delete_if=col("is_stored"))
