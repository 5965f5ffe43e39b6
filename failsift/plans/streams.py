"""Queries that backfill a streaming job from the stored tables and return its result.

Each run writes to a new folder under ``output``. To consume a live source, start the job directly.
"""

from pyspark.sql import DataFrame, SparkSession

from failsift.sources.tables import read_table
from failsift.sources.workspace import new_folder, new_run_id
from failsift.streaming.backfill import backfill
from failsift.streaming.broken_tests import BrokenTests
from failsift.streaming.builds import BuildFeedback
from failsift.streaming.bursts import ErrorBursts
from failsift.streaming.first_seen import DistinctTotals, ExportIngest, NewErrorAlerts
from failsift.streaming.job import StreamJob
from failsift.streaming.report import LiveReport
from failsift.streaming.windows import FailureRateAlerts, HourlyErrors

_ARRIVAL_COLUMNS = {
    "test_executions": "received_at",
    "export_files": "uploaded_at",
    "builds": "started_at",
}


def stream_failure_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the top-five report as results stream in."""
    return _backfill(spark, data_dir, output, LiveReport, "test_executions")


def stream_export_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate and ingest uploads, maintaining running error counts per suite."""
    return _backfill(spark, data_dir, output, ExportIngest, "export_files")


def stream_hourly_errors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count errors per suite and hour, excluding rows that arrive more than a day late."""
    return _backfill(spark, data_dir, output, HourlyErrors, "test_executions")


def stream_new_error_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit exactly one alert when an error is first received for a suite."""
    return _backfill(spark, data_dir, output, NewErrorAlerts, "test_executions")


def stream_distinct_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate redelivered results, and maintain running totals by suite and status."""
    return _backfill(spark, data_dir, output, DistinctTotals, "test_executions")


def stream_error_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect bursts of the same error across several suites within a short time."""
    return _backfill(spark, data_dir, output, ErrorBursts, "test_executions")


def stream_failure_rate_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert when a suite's failure rate is at least 50% over a one-day sliding window."""
    return _backfill(spark, data_dir, output, FailureRateAlerts, "test_executions")


def stream_build_feedback(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join build starts with results to report failures in each build's first 30 minutes."""
    return _backfill(
        spark, data_dir, output, BuildFeedback, "builds", "test_executions"
    )


def stream_broken_tests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track currently failing tests and when each started failing."""
    return _backfill(spark, data_dir, output, BrokenTests, "test_executions")


def _backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    job: type[StreamJob],
    *tables: str,
) -> DataFrame:
    run_dir = f"{output}/run={new_run_id()}" if output else new_folder(spark, "stream")
    inputs = (
        (read_table(spark, data_dir, table), _ARRIVAL_COLUMNS[table])
        for table in tables
    )
    return backfill(job(spark, run_dir), *inputs)
