"""Queries about error and failure rate trends."""

from pyspark.sql import DataFrame, SparkSession

from failsift.analytics import shifts, trends
from failsift.jobs.daily import publish_daily_top_errors
from failsift.sources.tables import read_log
from failsift.sources.workspace import new_folder


def daily_top_errors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each suite's five most frequent errors per day to a table partitioned by day."""
    return publish_daily_top_errors(
        read_log(spark, data_dir), output or new_folder(spark, "daily")
    )


def new_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find errors that first appeared in a suite during the last seven days."""
    return trends.new_errors(read_log(spark, data_dir))


def day_over_day_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each suite's errors with those from the previous day it ran."""
    return trends.day_over_day_changes(read_log(spark, data_dir))


def returned_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find errors that recurred after their suite ran without them for more than two weeks."""
    return trends.returned_errors(read_log(spark, data_dir))


def error_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when an error's frequency reaches three times its trailing two-week baseline."""
    return trends.error_spikes(read_log(spark, data_dir))


def weekly_suite_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each suite's weekly failure rate and distinct error count."""
    return trends.weekly_suite_trend(read_log(spark, data_dir))


def error_trend_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each error's trend slope per suite, adjusted for execution volume."""
    return trends.error_trend_slopes(read_log(spark, data_dir))


def failure_rate_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each suite's history at sustained level shifts in its failure rate."""
    return shifts.failure_rate_shifts(read_log(spark, data_dir))
