"""Jobs that ingest CSV exports from other teams. An invalid file never blocks the rest.

Reports are overwritten on each run. Logs, problem lists and quarantined records are append-only:
each run writes to its own ``run=<id>`` folder.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from failsift.jobs.reports import (
    ReportRun,
    log_problems,
    publish_report,
    record_problems,
)
from failsift.operators.counts import DEFAULT_TOP_N
from failsift.operators.exports import (
    find_bad_records,
    build_run_log,
    scan_exports,
    validate_and_scan,
    validate_exports,
)
from failsift.operators.report import failure_report
from failsift.sources.report_files import withdraw_file_reports, write_file_reports
from failsift.sources.workspace import materialize, save_run


def publish_file_reports(
    exports: DataFrame, output: str, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Write one report per accepted export under ``<output>/reports`` and return all reports.

    All files are processed in a single query plan, keyed by file and suite, instead of one job per
    file. If a file is now rejected, its previously published report is removed.
    """
    validation, executions = validate_and_scan(exports)
    log_problems(validation, f"{output}/run_log")
    file_executions = executions.withColumn("row_id", col("record_no"))
    reports = materialize(
        failure_report(file_executions, n, ["file_name", "test_suite"])
    )
    withdraw_file_reports(validation.filter(~col("accepted")), f"{output}/reports")
    write_file_reports(reports, validation.filter("accepted"), f"{output}/reports")
    save_run(build_run_log(validation, executions), output, "run_log")
    return reports


def publish_folder_report(
    exports: DataFrame, output: str, n: int = DEFAULT_TOP_N
) -> ReportRun:
    """Write a combined report for all accepted exports, and record rejections and warnings."""
    validation, executions = validate_and_scan(exports)
    record_problems(validation, output)
    return publish_report(executions, output, n)


def store_records(exports: DataFrame, output: str) -> DataFrame:
    """Write the retained records of all accepted exports to a table under ``<output>/records``."""
    return save_run(scan_exports(exports), output, "records")


def store_run_log(exports: DataFrame, output: str) -> DataFrame:
    """Write each export's outcome, warnings and counts under ``<output>/run_log``."""
    return save_run(
        build_run_log(validate_exports(exports), scan_exports(exports)),
        output,
        "run_log",
    )


def quarantine_bad_records(exports: DataFrame, output: str) -> DataFrame:
    """Return all malformed records, and write the dropped ones to ``<output>/quarantine``."""
    malformed = materialize(find_bad_records(exports))
    save_run(malformed.filter(col("handling") == "dropped"), output, "quarantine")
    return malformed
