"""Windowed streaming aggregations that use test finish time as event time.

Results are expected in ``received_at`` order. Lateness is determined from each row alone, so
output does not depend on batch boundaries. The watermark is only used to evict state, and its
delay is long enough that it never drops an on-time row. If a source is out of order by more than
a day, the rows that fall behind the watermark are reported in a warning.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import DataStreamWriter

from failsift.functions.status import is_failing
from failsift.functions.times import (
    ALLOWED_DELAY,
    as_instant,
    as_timestamp_ntz,
    is_on_time,
)
from failsift.operators.counts import ERROR, count_events, count_by_status
from failsift.operators.events import error_events
from failsift.sources.tables import SCHEMAS
from failsift.streaming.job import StreamJob, write_to_table


def with_event_time(df: DataFrame, results: DataFrame) -> DataFrame:
    """Add a watermarked ``event_time`` to ``df``, which is derived from the ``results`` stream.

    An agent whose clock runs ahead would advance a single watermark past rows yet to arrive.
    Spark uses the minimum of multiple watermarks, so a second watermark on arrival time guards
    against this clock skew. The arrival-time branch of the union contributes no rows.
    """
    if df.sparkSession.conf.get("spark.sql.streaming.multipleWatermarkPolicy") != "min":
        raise ValueError("spark.sql.streaming.multipleWatermarkPolicy must be 'min'")
    timestamped = df.withColumn("event_time", as_instant(col("finished_at")))
    arrivals = (
        results.select(as_instant(col("received_at")).alias("event_time"))
        .withWatermark("event_time", ALLOWED_DELAY)
        .filter(col("event_time").isNull())
    )
    watermarked = timestamped.withWatermark("event_time", ALLOWED_DELAY)
    return watermarked.unionByName(arrivals, allowMissingColumns=True)


class HourlyErrors(StreamJob):
    """Counts events per hour, suite and signature. Late failing rows go to ``set_aside``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = """
            hour_start timestamp_ntz, test_suite string, signature string, events bigint,
            failed_tests bigint, unstable_tests bigint"""
        self.counts = self.table("hourly_errors", schema, ["hour_start", *ERROR])
        self.set_aside = self.table("set_aside", SCHEMAS["test_executions"])

    def sinks(self, results: DataFrame) -> Mapping[str, DataStreamWriter]:
        events = with_event_time(error_events(results.filter(is_on_time())), results)
        hourly = count_events(
            events, [window("event_time", "1 hour"), *ERROR], *count_by_status()
        )
        hourly = hourly.withColumn("hour_start", as_timestamp_ntz(col("window.start")))
        return {
            "hourly_errors": write_to_table(hourly, self.counts),
            "set_aside": write_to_table(
                results.filter(is_failing() & ~is_on_time()), self.set_aside
            ),
        }

    def read(self) -> DataFrame:
        return self.counts.read()


class FailureRateAlerts(StreamJob):
    """Alerts when a suite's failure rate in a 24-hour window is at least ``min_rate``.

    Windows slide every six hours. An alert is upserted as soon as the running counts meet the
    thresholds, and is deleted if later results bring the rate back below ``min_rate``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_executions: int = 10,
        min_rate: float = 0.5,
    ):
        super().__init__(spark, folder)
        self.min_executions = min_executions
        self.min_rate = min_rate
        schema = """
            test_suite string, window_start timestamp_ntz, executions bigint, failing bigint,
            failure_rate double"""
        self.alerts = self.table("alerts", schema, ["test_suite", "window_start"])

    def sinks(self, results: DataFrame) -> Mapping[str, DataStreamWriter]:
        valid_results = results.filter(is_on_time() & col("test_suite").isNotNull())
        failure_rates = (
            with_event_time(valid_results, results)
            .groupBy(window("event_time", "24 hours", "6 hours"), "test_suite")
            .agg(
                count("*").alias("executions"), count_if(is_failing()).alias("failing")
            )
            .filter(col("executions") >= self.min_executions)
            .withColumns(
                {
                    "window_start": as_timestamp_ntz(col("window.start")),
                    "failure_rate": col("failing") / col("executions"),
                }
            )
        )
        return {
            "alerts": write_to_table(
                failure_rates, self.alerts, col("failure_rate") < self.min_rate
            )
        }

    def read(self) -> DataFrame:
        return self.alerts.read()
