"""Consolidate error events from all sources into one table and catalog where each error occurs."""

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count_distinct,
    count_if,
    lit,
    struct,
)

from failsift.functions.status import FAILED, UNSTABLE, has_status
from failsift.jobs.reports import record_problems
from failsift.operators.events import error_events
from failsift.operators.exports import validate_and_scan
from failsift.sources.stored_table import StoredTable
from failsift.sources.workspace import new_run_id

# Maps each source to its catalog column, in priority order for selecting the example message.
SOURCES = {"log": "log_events", "exports": "export_events", "rigs": "rig_events"}

_EVENTS_SCHEMA = """
    source string, file_name string, row_no bigint, test_suite string, execution_result string,
    signature string, message_pos int, message_raw string"""
_CATALOG_SCHEMA = """
    signature string, log_events bigint, export_events bigint, rig_events bigint,
    failed_tests bigint, unstable_tests bigint, suites bigint, example_source string,
    example_message string"""


class ErrorCatalog:
    """Manages the ``events`` and ``catalog`` tables in ``folder``. Each load overwrites both."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.events = StoredTable(spark, f"{folder}/events", _EVENTS_SCHEMA)
        self.catalog = StoredTable(spark, f"{folder}/catalog", _CATALOG_SCHEMA)

    def load(self, log: DataFrame, exports: DataFrame, rig_results: DataFrame) -> None:
        """Store the error events from ``log``, ``rig_results`` and the accepted ``exports``.

        ``log`` and ``rig_results`` are executions DataFrames. Rejected files and files with
        warnings are recorded in the folder. The catalog is derived from the stored events to keep
        the two tables consistent.
        """
        validation, records = validate_and_scan(exports)
        record_problems(validation, self.folder)
        null_file_name = lit(None).cast("string")
        source_dfs = (
            _build_events("log", log, null_file_name, "row_id"),
            _build_events("exports", records, col("file_name"), "record_no"),
            _build_events("rigs", rig_results, null_file_name, "row_id"),
        )
        event_dfs = (df.select(*self.events.columns) for df in source_dfs)
        run_id = new_run_id()
        self.events.overwrite(
            run_id, functools.reduce(DataFrame.unionByName, event_dfs)
        )
        self.catalog.overwrite(run_id, _build_catalog(self.events.read()))

    def read(self) -> DataFrame:
        """Return each signature's event counts by source and status, suite count and example."""
        return self.catalog.read()


def _build_events(
    source: str, executions: DataFrame, file_name: Column, row_no_col: str
) -> DataFrame:
    lineage_columns = {
        "source": lit(source),
        "file_name": file_name,
        "row_no": col(row_no_col),
    }
    return error_events(executions).withColumns(lineage_columns)


def _build_catalog(events: DataFrame) -> DataFrame:
    source = col("source")
    priority = array_position(lit(list(SOURCES)), source)
    example = F.min(
        struct(priority, "message_pos", "file_name", "row_no", "message_raw", source)
    )
    return events.groupBy("signature").agg(
        *(count_if(source == name).alias(column) for name, column in SOURCES.items()),
        count_if(has_status(FAILED)).alias("failed_tests"),
        count_if(has_status(UNSTABLE)).alias("unstable_tests"),
        count_distinct("test_suite").alias("suites"),
        example["source"].alias("example_source"),
        example["message_raw"].alias("example_message"),
    )
