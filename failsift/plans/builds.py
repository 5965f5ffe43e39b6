"""Queries that relate errors to builds."""

from pyspark.sql import DataFrame, SparkSession

from failsift.analytics import builds, incidents, triage
from failsift.sources.tables import read_log, read_table


def build_error_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the errors each build introduced, resolved and inherited from its parent."""
    builds_df = read_table(spark, data_dir, "builds")
    return builds.build_error_diff(read_log(spark, data_dir), builds_df)


def culprit_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ancestor build that introduced each error in each build."""
    builds_df = read_table(spark, data_dir, "builds")
    return builds.culprit_builds(read_log(spark, data_dir), builds_df)


def build_failure_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each build's final-attempt failures as tracked, inherited, flaky or new."""
    builds_df, issues_df = (
        read_table(spark, data_dir, name) for name in ("builds", "known_issues")
    )
    return triage.build_failure_triage(read_log(spark, data_dir), builds_df, issues_df)


def branch_only_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find errors seen on a topic branch but never on the main branch of the same CI job."""
    builds_df = read_table(spark, data_dir, "builds")
    return builds.branch_only_errors(read_log(spark, data_dir), builds_df)


def platform_specific_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find errors that are at least twice as frequent on one platform as overall."""
    builds_df = read_table(spark, data_dir, "builds")
    return builds.platform_specific_errors(read_log(spark, data_dir), builds_df)


def root_cause_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failures into incidents by root cause: outage, faulty agent, code change or other."""
    builds_df = read_table(spark, data_dir, "builds")
    return incidents.root_cause_incidents(read_log(spark, data_dir), builds_df)


def incident_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each error event with the incident it is attributed to."""
    builds_df = read_table(spark, data_dir, "builds")
    return incidents.incident_events(read_log(spark, data_dir), builds_df)
