"""The main job: build and publish a top-N failure report from test results."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    concat_ws,
    format_string,
    lit,
    nullif,
)

from failsift.functions.signatures import Mask
from failsift.operators.counts import DEFAULT_TOP_N
from failsift.operators.exports import (
    RUN_COUNT_COLUMNS,
    run_count_aggregates,
    run_counts,
    validate_and_scan,
)
from failsift.operators.layout import InputError, Layout, bind_layout
from failsift.operators.report import failure_report
from failsift.sources.csv_files import read_csv_exports
from failsift.sources.files import HadoopFiles
from failsift.sources.report_files import write_report_file, write_report_parts
from failsift.sources.workspace import materialize, new_folder, new_run_id, save_run

log = logging.getLogger(__name__)

REPORT_NAME = "failure_report"

_FILES_NAMED_IN_LOG = 20


@dataclass(frozen=True)
class ReportRun:
    """A published report with its output path and input counts."""

    report: DataFrame
    path: str
    rows_read: int
    failing_rows: int
    messages: int


def run_report(
    spark: SparkSession,
    source: DataFrame | str,
    output: str,
    layout: Layout = Layout(),
    n: int = DEFAULT_TOP_N,
    *,
    name: str = REPORT_NAME,
    extra_masks: Sequence[Mask] = (),
    single_file: bool = True,
) -> ReportRun:
    """Write a report for ``source`` to ``<output>/<name>.csv``, overwriting any existing file.

    ``source`` is a DataFrame, a path ending in ``.parquet``, or a CSV file, directory or glob.
    Raises ``InputError`` if any input is unreadable or lacks the columns required by ``layout``.
    Non-fatal problems with CSV files are written to ``output`` by ``record_problems``.
    If ``single_file`` is false, the report is written to a new directory of ordered part files.
    """
    if isinstance(source, DataFrame):
        executions = bind_layout(source, layout)
    elif source.rstrip("/").endswith(".parquet"):
        executions = bind_layout(spark.read.parquet(source), layout)
    else:
        executions = read_csv_executions(spark, source, layout, output)
    return publish_report(
        executions,
        output,
        n,
        name=name,
        extra_masks=extra_masks,
        single_file=single_file,
    )


def publish_report(
    executions: DataFrame,
    output: str,
    n: int = DEFAULT_TOP_N,
    *,
    name: str = REPORT_NAME,
    extra_masks: Sequence[Mask] = (),
    single_file: bool = True,
) -> ReportRun:
    """Write the report for ``executions`` and log the run's counts to ``<output>/logs``."""
    run_name = f"{name}-{new_run_id()}"
    observation = Observation()
    observed = executions.observe(observation, *run_count_aggregates(executions))
    report = materialize(failure_report(observed, n, extra_masks=extra_masks))
    if single_file:
        path = write_report_file(report, output, name)
    else:
        path = write_report_parts(report, f"{output}/{run_name}")

    # With no failures, Spark prunes the scan from the plan along with its observed metrics.
    counts = run_counts(executions).first() if report.isEmpty() else observation.get
    rows_read, failing_rows, messages = (counts[column] for column in RUN_COUNT_COLUMNS)
    summary = f"{rows_read} rows read, {failing_rows} failing, {messages} messages; wrote {path}"
    log.info(summary)
    HadoopFiles(executions.sparkSession).create(
        f"{output}/logs/{run_name}.log", f"{summary}\n"
    )
    return ReportRun(report, path, rows_read, failing_rows, messages)


def read_csv_executions(
    spark: SparkSession, path: str, layout: Layout = Layout(), output: str | None = None
) -> DataFrame:
    """Read executions from the CSV files at ``path``. Raises ``InputError`` if any is rejected.

    Hidden files and missing message columns only cause a warning and are recorded in ``output``.
    """
    validation, executions = validate_and_scan(
        read_csv_exports(spark, path, layout), whole=True
    )
    visible_files = validation.filter(col("outcome") != "hidden")
    if visible_files.isEmpty():
        raise InputError(f"there are no files at {path}, or only hidden ones")
    if rejected := describe_files(visible_files.filter(~col("accepted"))):
        raise InputError(f"cannot report on {rejected}")
    record_problems(validation, output or new_folder(spark, "problems"))
    return executions.drop("file_name", "record_no")


def record_problems(validation: DataFrame, output: str) -> None:
    """List every file that is not ``ok`` in ``<output>/rejected`` or ``<output>/warned``."""
    save_run(validation.filter(~col("accepted")), output, "rejected")
    save_run(validation.filter(col("outcome") == "warned"), output, "warned")
    log_problems(validation, f"{output}/rejected and {output}/warned")


def log_problems(validation: DataFrame, location: str) -> None:
    """Log a warning with the count of non-``ok`` files, the list's location and the first few."""
    problems = validation.filter(col("outcome") != "ok")
    if summary := describe_files(problems):
        log.warning(
            "problems with %d files, listed in %s: %s",
            problems.count(),
            location,
            summary,
        )


def describe_files(validation: DataFrame) -> str:
    """Format the first few files and their outcomes as a log line; empty if there are no files."""
    missing = array_remove(array("missing_required", "missing_messages"), "")
    detail = concat_ws(
        ", lacks ", "outcome", nullif(array_join(missing, ", "), lit(""))
    )
    lines = validation.orderBy("file_name").select(
        format_string("%s (%s)", "file_name", detail)
    )
    entries = [line for (line,) in lines.take(_FILES_NAMED_IN_LOG + 1)]
    suffix = " and more" if len(entries) > _FILES_NAMED_IN_LOG else ""
    return "; ".join(entries[:_FILES_NAMED_IN_LOG]) + suffix
