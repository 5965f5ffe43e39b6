"""Queries about suites and their owners."""

from pyspark.sql import DataFrame, SparkSession

from failsift.analytics import suite_profiles, suites
from failsift.sources.tables import read_log, read_table


def suite_status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed and unstable executions per suite, including those without messages."""
    return suites.suite_status_totals(read_log(spark, data_dir))


def top_errors_per_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each suite's five most frequent errors in long format, for dashboards and joins."""
    return suites.top_errors_per_suite(read_log(spark, data_dir))


def other_errors_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the report's "other errors" columns for each suite."""
    return suites.other_errors_reconciliation(read_log(spark, data_dir))


def suite_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each suite's pass rate and error concentration."""
    return suites.suite_stability(read_log(spark, data_dir))


def error_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smallest set of errors that accounts for 80% of each suite's events."""
    return suites.error_pareto(read_log(spark, data_dir))


def owner_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up failures to team, division and organisation level."""
    owners = read_table(spark, data_dir, "suite_owners")
    return suites.owner_rollup(read_log(spark, data_dir), owners)


def triage_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample three raw messages for each of a suite's top errors."""
    return suites.triage_sample(read_log(spark, data_dir))


def similar_suites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each suite to another suite with a similar error profile."""
    return suite_profiles.similar_suites(read_log(spark, data_dir))
