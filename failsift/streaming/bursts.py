"""Detect likely outages: bursts of the same error across several suites in a short time."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when
from pyspark.sql.streaming import DataStreamWriter

from failsift.functions.times import is_on_time
from failsift.operators.counts import ERROR, count_events, sum_columns
from failsift.operators.events import error_events
from failsift.operators.joins import lookup_join
from failsift.sources.workspace import scratch_tables
from failsift.streaming.job import StreamJob, foreach_batch, min_time_literal

_BURST_KEYS = ("signature", "burst_start", "burst_end")
_SCHEMA = "signature string, burst_start timestamp_ntz, burst_end timestamp_ntz, events bigint"


class ErrorBursts(StreamJob):
    """Sessionize on-time errors by signature. Inactivity longer than ``gap`` ends a burst.

    Session windows would send all events of a common error to a single task, and emit a burst only
    a day after it ends. Instead, each batch is pre-aggregated in tumbling windows of length ``gap``,
    since no pause within a window can end a burst. The windows are then merged with stored bursts
    within the gap. ``parts`` stores every burst per suite, even those still too small to report.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        gap: str = "30 minutes",
        min_events: int = 5,
        min_suites: int = 3,
    ):
        super().__init__(spark, job_dir)
        self.gap = gap
        self.min_events = min_events
        self.min_suites = min_suites
        keys = ["signature", "burst_start"]
        self.bursts = self.table("bursts", f"{_SCHEMA}, suites bigint", keys)
        self.parts = self.table(
            "parts", f"{_SCHEMA}, test_suite string", [*keys, "test_suite"]
        )

    def sinks(self, results: DataFrame) -> Mapping[str, DataStreamWriter]:
        events = error_events(results.filter(is_on_time())).select(
            *ERROR, "finished_at"
        )
        return {"bursts": foreach_batch(events, self._update)}

    def read(self) -> DataFrame:
        return self.bursts.read()

    def _update(self, events: DataFrame, batch_id: int) -> None:
        window_start = F.window("finished_at", self.gap)["start"].alias("span")
        bounds = (
            F.min("finished_at").alias("first"),
            F.max("finished_at").alias("last"),
        )
        start = col("burst_start")
        end = col("burst_end")
        with scratch_tables(self.spark) as materialize:
            windows = materialize(
                count_events(
                    events.select("*", window_start), ["span", *ERROR], *bounds
                )
            )
            cutoff = min_time_literal(windows, col("first")) - expr(
                f"interval {self.gap}"
            )
            recent = self.parts.read().filter(end >= cutoff)
            signatures = windows.select("signature").distinct()
            reopened = materialize(
                lookup_join(recent, signatures, ["signature"], "left_semi")
            )
            spans = reopened.withColumns({"span": start, "first": start, "last": end})
            merged = materialize(
                self._chain(windows.unionByName(spans.select(*windows.columns)))
            )

            # Commit ``parts`` last so that an interrupted batch is retried from the same state.
            self.bursts.replace(
                batch_id, self._reportable(reopened), self._reportable(merged)
            )
            self.parts.replace(batch_id, reopened, merged)

    def _chain(self, spans: DataFrame) -> DataFrame:
        """Merge each signature's time spans into bursts where they are at most ``gap`` apart."""
        window = Window.partitionBy("signature").orderBy("first", "span")
        prev_end = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
        within_gap = (
            col("first") <= prev_end + expr(f"interval {self.gap}")
        ).eqNullSafe(True)
        bursts = (
            spans.groupBy("signature", "span")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .withColumn("start", when(~within_gap, col("first")))
            .withColumn("burst_start", F.max("start").over(window))
            .withColumn(
                "burst_end", F.max("last").over(Window.partitionBy(*self.bursts.keys))
            )
            .select("span", *_BURST_KEYS)
        )
        per_suite = lookup_join(spans, bursts, ["signature", "span"]).groupBy(
            *_BURST_KEYS, "test_suite"
        )
        return per_suite.agg(*sum_columns("events"))

    def _reportable(self, suite_bursts: DataFrame) -> DataFrame:
        return (
            suite_bursts.groupBy(*_BURST_KEYS)
            .agg(*sum_columns("events"), count("*").alias("suites"))
            .filter(
                (col("events") >= self.min_events) & (col("suites") >= self.min_suites)
            )
        )
