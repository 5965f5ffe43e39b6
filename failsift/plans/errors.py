"""Queries about errors across suites, and about the issues that track them."""

from pyspark.sql import DataFrame, SparkSession

from failsift.analytics import error_sets, errors, fix_order, issues
from failsift.sources.tables import read_log, read_table


def cross_suite_top_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 errors by frequency, with the suites, tests, builds and time affected."""
    return errors.cross_suite_top_errors(read_log(spark, data_dir))


def error_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find first and second errors that tend to co-occur within an execution."""
    return errors.error_cooccurrence(read_log(spark, data_dir))


def failing_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each network address in failure messages."""
    return errors.failing_addresses(read_log(spark, data_dir))


def stack_frame_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source files and lines that appear in failure stack traces."""
    return errors.stack_frame_hotspots(read_log(spark, data_dir))


def frequent_error_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs and triples of errors that frequently co-occur in a suite run."""
    return error_sets.frequent_error_sets(read_log(spark, data_dir))


def greedy_fix_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prioritize ten errors to fix, using greedy set cover over the affected tests."""
    return fix_order.greedy_fix_order(read_log(spark, data_dir))


def known_issue_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the failures matching each known issue, including those after it was closed."""
    issues_df = read_table(spark, data_dir, "known_issues")
    return issues.known_issue_impact(read_log(spark, data_dir), issues_df)


def untracked_top_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each suite's five most frequent errors that no open issue covered."""
    issues_df = read_table(spark, data_dir, "known_issues")
    return issues.untracked_top_errors(read_log(spark, data_dir), issues_df)


def known_issue_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most similar known issue for errors with no exact match."""
    issues_df = read_table(spark, data_dir, "known_issues")
    return issues.known_issue_suggestions(read_log(spark, data_dir), issues_df)
