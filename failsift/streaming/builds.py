"""Early build feedback from joining the stream of build starts with the stream of test results."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, floor, struct
from pyspark.sql.streaming import DataStreamWriter

from failsift.analytics.builds import BUILD_KEYS, SUITE_RUN_KEYS
from failsift.functions.status import is_failing
from failsift.operators.counts import sum_columns
from failsift.operators.joins import lookup_join, salted_join
from failsift.streaming.job import StreamJob, foreach_batch

_BUILDS_PER_PART = 10_000


class BuildFeedback(StreamJob):
    """Count failures in each build's ``early`` window, regardless of arrival order or lateness.

    Without a watermark, a stream-stream join would keep every failure in state indefinitely.
    Instead, failures of known builds are counted and discarded. Only failures that arrive before
    their build are buffered, in ``waiting``, until the build's start event arrives.
    """

    def __init__(self, spark: SparkSession, job_dir: str, early: str = "30 minutes"):
        super().__init__(spark, job_dir)
        self.early = early
        matches_schema = """
            build_id bigint, ci_job string, test_suite string, early_failures bigint,
            first struct<finished_at: timestamp_ntz, row_id: bigint>"""
        feedback_schema = """
            build_id bigint, ci_job string, early_failures bigint, suites bigint,
            first_row_id bigint, first_failure_at timestamp_ntz"""
        builds_schema = "build_id bigint, ci_job string, started_at timestamp_ntz"
        waiting_schema = "build_id bigint, row_id bigint, test_suite string, finished_at timestamp_ntz"
        build_bucket = floor(col("build_id") / _BUILDS_PER_PART)
        self.builds = self.table("builds", builds_schema, part=build_bucket)
        self.waiting = self.table(
            "waiting", waiting_schema, ["build_id", "row_id"], build_bucket
        )
        self.matches = self.table("matches", matches_schema, part=build_bucket)
        self.feedback = self.table("feedback", feedback_schema, BUILD_KEYS)

    def sinks(
        self, builds: DataFrame, results: DataFrame
    ) -> Mapping[str, DataStreamWriter]:
        starts = builds.filter(col("started_at").isNotNull()).select(
            *self.builds.columns
        )
        failures = results.filter(is_failing()).dropna(
            subset=["build_id", "finished_at"]
        )
        events = starts.unionByName(
            failures.select(*self.waiting.columns), allowMissingColumns=True
        )
        return {"feedback": foreach_batch(events, self._update)}

    def read(self) -> DataFrame:
        return self.feedback.read()

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        is_build_start = col("started_at").isNotNull()
        starts = batch_df.filter(is_build_start).select(*self.builds.columns).distinct()
        failures = batch_df.filter(~is_build_start).select(*self.waiting.columns)

        existing_builds = self.builds.read_near(starts)
        self.builds.apply(
            batch_id, starts.join(existing_builds, "build_id", "left_anti")
        )
        known_builds = self.builds.read_near(failures)
        new_builds = self.builds.read_batch(batch_id)
        # A build is new in exactly one batch, so each buffered failure is matched exactly once.
        resolved = salted_join(
            self.waiting.read_near(new_builds), new_builds, BUILD_KEYS
        )
        matched = salted_join(failures, known_builds, BUILD_KEYS).unionByName(resolved)
        self.matches.apply(batch_id, self._count_early(matched))
        self.waiting.replace(
            batch_id,
            resolved,
            salted_join(failures, known_builds, BUILD_KEYS, "left_anti"),
        )

        affected_ids = self.matches.read_batch(batch_id).select("build_id").distinct()
        feedback = (
            lookup_join(
                self.matches.read_near(affected_ids),
                affected_ids,
                BUILD_KEYS,
                "left_semi",
            )
            .groupBy("build_id", "ci_job")
            .agg(
                *sum_columns("early_failures"),
                count_distinct("test_suite").alias("suites"),
                F.min("first")["row_id"].alias("first_row_id"),
                F.min("first")["finished_at"].alias("first_failure_at"),
            )
        )
        self.feedback.apply(batch_id, feedback)

    def _count_early(self, failures: DataFrame) -> DataFrame:
        start = col("started_at")
        is_early = col("finished_at").between(
            start, start + expr(f"interval {self.early}")
        )
        first_failure = F.min(struct("finished_at", "row_id")).alias("first")
        per_suite = failures.filter(is_early).groupBy(*SUITE_RUN_KEYS, "ci_job")
        return per_suite.agg(count("*").alias("early_failures"), first_failure)
