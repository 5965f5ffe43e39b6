"""Queries for the failure report and its intermediate tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from failsift.jobs.reports import ReportRun, run_report
from failsift.operators import counts, events, exports, report
from failsift.operators.layout import Layout
from failsift.sources.report_files import read_report_records, read_reports
from failsift.sources.tables import read_log, read_table
from failsift.sources.workspace import new_folder

LOG_LAYOUT = Layout(
    suite="test_suite",
    status="execution_result",
    messages=("failure_message_1", "failure_message_2"),
    order="row_id",
)
RIG_LAYOUT = Layout(
    suite="test_group",
    status="verdict",
    messages="step_error, setup_error,,teardown_error,console_tail,exit_code",
    order="result_id",
)


def failure_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each suite's five most frequent errors and totals for the remaining errors."""
    return _report_on_log(spark, data_dir, output).report


def totals_only_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish only the per-suite totals of events, failed tests and unstable tests."""
    return _report_on_log(
        spark, data_dir, output, n=0, name="totals_only_report"
    ).report


def custom_columns_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a top-ten report on hardware rig results, which use a custom column layout."""
    rig_results = read_table(spark, data_dir, "rig_results")
    output = output or new_folder(spark, "reports")
    return run_report(
        spark, rig_results, output, RIG_LAYOUT, n=10, name="custom_columns_report"
    ).report


def report_csv_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the report and return its raw CSV records, starting with the header."""
    path = _report_on_log(spark, data_dir, output).path
    return read_report_records(spark, path).select("record_no", "record_text")


def report_read_back(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a top-five and a top-ten report, and load both files into one long-format table."""
    output = output or new_folder(spark, "reports")
    failure_report(spark, data_dir, output)
    custom_columns_report(spark, data_dir, output)
    return read_reports(spark, f"{output}/{{failure_report,custom_columns_report}}.csv")


def display_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report in published sort order with display headers, without writing a file."""
    report_df = report.failure_report(read_log(spark, data_dir))
    return report.display_headers(report.sort_report(report_df))


def run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input rows, failing rows and non-blank messages for a report on the log."""
    return exports.run_counts(read_log(spark, data_dir))


def failure_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot failed and unstable executions into one row per non-blank message."""
    message_source = concat(lit(events.MESSAGE_PREFIX), "message_pos").alias(
        "message_source"
    )
    return events.failure_messages(read_log(spark, data_dir)).select(
        "row_id",
        "message_pos",
        message_source,
        "test_suite",
        "execution_result",
        "message_raw",
    )


def error_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one event per failing execution and distinct error, the unit most queries count."""
    status_flags = ("is_failed", "is_unstable")
    return events.error_events(read_log(spark, data_dir)).select(
        "row_id", "signature", "test_suite", "message_pos", "message_raw", *status_flags
    )


def signature_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by status for each suite and signature, with one example message."""
    return counts.signature_counts(events.error_events(read_log(spark, data_dir)))


def _report_on_log(
    spark: SparkSession, data_dir: str, output: str | None, **options: int | str
) -> ReportRun:
    output = output or new_folder(spark, "reports")
    return run_report(spark, read_log(spark, data_dir), output, LOG_LAYOUT, **options)
