"""Queries about individual tests, their retries and the CI agents that run them."""

from pyspark.sql import DataFrame, SparkSession

from failsift.analytics import verdicts
from failsift.sources.tables import read_log


def flaky_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tests that repeatedly alternate between passing and failing."""
    return verdicts.flaky_tests(read_log(spark, data_dir))


def time_to_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per suite, how long tests stay broken before they pass again."""
    return verdicts.time_to_repair(read_log(spark, data_dir))


def breakages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each interval during which a test was broken, and when it was repaired."""
    return verdicts.breakages(read_log(spark, data_dir))


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retry success rate for each error."""
    return verdicts.retry_outcomes(read_log(spark, data_dir))


def final_attempt_top_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each suite's top errors, counting only the final attempt per test and build."""
    return verdicts.final_attempt_top_errors(read_log(spark, data_dir))


def agent_excess_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find agents on which tests exceed their baseline failure rates."""
    return verdicts.agent_excess_failures(read_log(spark, data_dir))
