"""Audit queries for execution log data quality and message masking."""

from pyspark.sql import DataFrame, SparkSession

from failsift.analytics import audits
from failsift.sources.tables import read_log


def message_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message signatures for each execution."""
    return audits.message_signatures(read_log(spark, data_dir))


def mask_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failure message after every masking step that changed it."""
    return audits.mask_trace(read_log(spark, data_dir))


def mask_step_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages changed by each masking step and the distinct messages that remain."""
    return audits.mask_step_effects(read_log(spark, data_dir))


def status_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every status value in the log to identify failures that reports miss."""
    return audits.status_value_audit(read_log(spark, data_dir))


def resent_execution_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate executions in the log and count the extra events they add."""
    return audits.duplicate_execution_audit(read_log(spark, data_dir))


def arrival_delay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify machines with late-arriving results, missing timestamps or clocks running ahead."""
    return audits.arrival_delay_audit(read_log(spark, data_dir))
