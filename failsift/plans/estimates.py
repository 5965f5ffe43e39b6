"""Queries for approximate aggregates and model predictions."""

from pyspark.sql import DataFrame, SparkSession

from failsift.analytics import sketches
from failsift.jobs import models
from failsift.sources.tables import read_log, read_table
from failsift.sources.workspace import new_folder, save_run


def approx_top_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find errors with at least 5% of their suite's events, using a bounded-size sketch."""
    return sketches.approx_top_errors(read_log(spark, data_dir))


def approx_distinct_errors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate weekly and cumulative distinct errors and affected tests per suite from sketches."""
    weekly_sketches = sketches.weekly_sketches(read_log(spark, data_dir))
    stored_sketches = save_run(
        weekly_sketches, output or new_folder(spark, "sketches"), "weekly_sketches"
    )
    return sketches.distinct_estimates(stored_sketches)


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate duration quantiles of passing, failed and unstable executions per suite."""
    return sketches.approx_duration_quantiles(read_log(spark, data_dir))


def failure_cause_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the cause of each failure with a message, using a model trained on triage labels."""
    labels = read_table(spark, data_dir, "triage_labels")
    output = output or new_folder(spark, "causes")
    return models.classify_causes(read_log(spark, data_dir), labels, output)


def next_failure_risk(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the failure probability of each execution in the last two weeks from prior data."""
    return models.forecast_failures(
        read_log(spark, data_dir), output or new_folder(spark, "risk")
    )
